-- uses: named_prices
SELECT symbol, name, round(avg(volatility_30d), 2) AS avg_volatility
FROM named_prices
GROUP BY ALL
HAVING avg_volatility IS NOT NULL
