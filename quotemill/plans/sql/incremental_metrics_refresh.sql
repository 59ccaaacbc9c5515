-- uses: daily_price_upsert
WITH starts AS (SELECT crypto_id, min(date) AS start FROM quote_updates WHERE price IS NOT NULL GROUP BY crypto_id),
filled AS (
    SELECT
        crypto_id, date, start,
        (price_usd / nullif(lag(price_usd) OVER history, 0) - 1) * 100 AS daily_return,
        last_value(total_volume IGNORE NULLS) OVER history AS known_volume
    FROM daily_price_upsert JOIN starts USING (crypto_id)
    WINDOW history AS (PARTITION BY crypto_id ORDER BY date)
)
SELECT
    crypto_id, date, daily_return,
    if(count(daily_return) OVER last_7 = 7, stddev_samp(daily_return) OVER last_7, NULL) AS volatility_7d,
    if(count(daily_return) OVER last_30 = 30, stddev_samp(daily_return) OVER last_30, NULL) AS volatility_30d,
    (known_volume / nullif(lag(known_volume) OVER history, 0) - 1) * 100 AS volume_change_24h
FROM filled
WINDOW
    history AS (PARTITION BY crypto_id ORDER BY date),
    last_7 AS (PARTITION BY crypto_id ORDER BY date ROWS 6 PRECEDING),
    last_30 AS (PARTITION BY crypto_id ORDER BY date ROWS 29 PRECEDING)
QUALIFY date >= start AND daily_return IS NOT NULL
