-- uses: tracked_prices
SELECT run_id, date, list(symbol ORDER BY symbol) AS symbols, list(price_usd ORDER BY symbol) AS prices
FROM (SELECT DISTINCT run_id, date FROM tracked_prices)
JOIN (SELECT DISTINCT run_id, symbol FROM tracked_prices) USING (run_id)
LEFT JOIN tracked_prices USING (run_id, date, symbol)
WHERE run_id NOT IN (SELECT run_id FROM tracked_prices GROUP BY run_id, symbol, date HAVING count(*) > 1)
GROUP BY run_id, date
