-- uses: named_prices
WITH grouped AS (
    SELECT symbol, name, avg(volatility_30d) AS mean, min(volatility_30d) AS low, max(volatility_30d) AS high
    FROM named_prices
    WHERE age <= 90 AND daily_return IS NOT NULL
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
