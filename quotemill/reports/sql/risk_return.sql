-- uses: named_prices
WITH grouped AS (
    SELECT symbol, name, avg(daily_return) AS reward, avg(volatility_30d) AS risk, reward / risk AS ratio
    FROM named_prices
    WHERE age <= 90
    GROUP BY symbol, name
    HAVING risk > 0
)
SELECT
    symbol, name, round(reward, 2) AS avg_daily_return_pct, round(risk, 2) AS avg_volatility_pct,
    round(ratio, 3) AS risk_return_ratio,
    CASE WHEN ratio > 0.5 THEN 'Excellent' WHEN ratio > 0.2 THEN 'Bon' WHEN ratio > 0 THEN 'Moyen' ELSE 'Faible' END
        AS risk_adjusted_rating
FROM grouped
