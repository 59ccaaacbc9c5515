-- Mean 30-row volatility per symbol over all history.
-- uses: named_prices
SELECT symbol, avg(volatility_30d) AS mean
FROM named_prices
GROUP BY symbol
HAVING mean IS NOT NULL
