-- The mean gap to the latest price is exactly zero for a frozen price, which a mean of prices need not show.
-- uses: price_changes
WITH means AS (
    SELECT
        crypto_id, symbol, name, new_price,
        avg(old_price) FILTER (days <= 7) AS short_mean,
        avg(new_price - old_price) FILTER (days <= 7) AS short_gap,
        avg(old_price) AS long_mean,
        avg(new_price - old_price) AS long_gap
    FROM price_changes
    WHERE days <= 30
    GROUP BY ALL
)
SELECT
    symbol, name, round(new_price, 2) AS current_price,
    round(short_mean, 2) AS ma_7_days, round(long_mean, 2) AS ma_30_days,
    round(short_gap / nullif(short_mean, 0) * 100, 2) AS vs_ma7_pct,
    round(long_gap / nullif(long_mean, 0) * 100, 2) AS vs_ma30_pct,
    CASE sign(short_gap) + sign(long_gap) WHEN 2 THEN 'Bullish' WHEN -2 THEN 'Bearish' ELSE 'Neutre' END AS trend_signal
FROM means
