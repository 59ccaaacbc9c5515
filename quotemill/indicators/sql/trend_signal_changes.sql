-- uses: prices
WITH signals AS (
    SELECT
        crypto_id, today.date, today.price_usd AS price,
        avg(other.price_usd) FILTER (today.date - other.date BETWEEN 0 AND 7) AS ma_7_days,
        avg(other.price_usd) FILTER (today.date - other.date BETWEEN 0 AND 30) AS ma_30_days,
        max(other.price_usd) FILTER (other.date - today.date = 7) AS later_price,
        CASE
            WHEN price - greatest(ma_7_days, ma_30_days) > 1e-12 * abs(price) THEN 'Bullish'
            WHEN least(ma_7_days, ma_30_days) - price > 1e-12 * abs(price) THEN 'Bearish'
            ELSE 'Neutre'
        END AS trend_signal
    FROM prices AS today JOIN prices AS other USING (crypto_id)
    WHERE today.date - other.date BETWEEN -7 AND 30
    GROUP BY crypto_id, today.date, price
)
SELECT
    crypto_id, date, lag(trend_signal) OVER (PARTITION BY crypto_id ORDER BY date) AS previous_signal, trend_signal,
    price AS price_usd, ma_7_days, ma_30_days, (later_price - price) / nullif(price, 0) * 100 AS next_7d_pct
FROM signals
QUALIFY previous_signal <> trend_signal
