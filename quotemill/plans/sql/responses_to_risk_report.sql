-- uses: parse_asset_info, parse_market_chart
WITH named AS (
    SELECT id AS crypto_id, symbol, name
    FROM parse_asset_info
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
),
daily AS (
    SELECT crypto_id, date, last(price ORDER BY fetched_at, response_id, position) AS price_usd
    FROM parse_market_chart
    WHERE price IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *, (price_usd / nullif(lag(price_usd) OVER (PARTITION BY crypto_id ORDER BY date), 0) - 1) * 100 AS change
    FROM daily
),
recent AS (
    SELECT crypto_id, if(count(change) OVER last_30 = 30, stddev_samp(change) OVER last_30, NULL) AS volatility
    FROM changes
    WINDOW last_30 AS (PARTITION BY crypto_id ORDER BY date ROWS 29 PRECEDING)
    QUALIFY change IS NOT NULL AND max(date) OVER () - date <= 90
),
grouped AS (
    SELECT symbol, name, avg(volatility) AS mean, min(volatility) AS low, max(volatility) AS high
    FROM recent JOIN named USING (crypto_id)
    GROUP BY ALL
)
SELECT
    symbol, name,
    round(mean, 2) AS avg_volatility_30d, round(low, 2) AS min_volatility, round(high, 2) AS max_volatility,
    CASE
        WHEN mean > 5 THEN 'Très volatile'
        WHEN mean > 3 THEN 'Volatile'
        WHEN mean > 1.5 THEN 'Modérément volatile'
        ELSE 'Peu volatile'
    END AS risk_category
FROM grouped
