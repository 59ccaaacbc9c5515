-- uses: measured_prices, assets
WITH steps AS (
    SELECT *, lead(date) OVER (PARTITION BY crypto_id ORDER BY date) - date AS step FROM measured_prices
)
SELECT
    crypto_id, count(symbol) > 0 AS is_known, count(date) AS price_rows, min(date) AS first_date,
    max(date) AS last_date,
    (last_date - first_date + 1 - price_rows)::INTEGER AS missing_days,
    if(price_rows > 0, coalesce(max(step) - 1, 0), NULL)::INTEGER AS longest_gap_days,
    min(age)::INTEGER AS stale_days
FROM steps FULL JOIN assets USING (crypto_id)
GROUP BY crypto_id
