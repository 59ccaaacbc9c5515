-- uses: date_totals, index_members
WITH days AS (
    SELECT date, count(crypto_id) AS member_count, coalesce(any_value(market_change), 0) AS index_return_pct
    FROM date_totals LEFT JOIN index_members USING (date)
    GROUP BY date
)
SELECT *, 100 * product(1 + index_return_pct / 100) OVER (ORDER BY date) AS index_level
FROM days
