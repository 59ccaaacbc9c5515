-- uses: symbol_volatilities
SELECT symbol, round(mean, 2) AS avg_volatility
FROM symbol_volatilities
ORDER BY avg_volatility DESC, symbol
LIMIT 3
