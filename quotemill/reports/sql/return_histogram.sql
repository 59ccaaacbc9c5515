-- uses: named_prices
WITH bins AS (
    SELECT crypto_id, symbol, greatest(-20, least(20, round(daily_return)))::INTEGER AS bin_pct, count(*) AS day_count
    FROM named_prices
    WHERE daily_return IS NOT NULL
    GROUP BY ALL
)
SELECT *, day_count / sum(day_count) OVER (PARTITION BY crypto_id) * 100 AS share_pct
FROM bins
