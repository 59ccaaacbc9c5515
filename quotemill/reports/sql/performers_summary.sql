-- uses: price_changes
SELECT symbol, name, round(change, 2) AS perf_30d, round(new_price, 2) AS prix_actuel
FROM price_changes
WHERE days = 30
ORDER BY perf_30d DESC NULLS LAST, symbol, crypto_id
LIMIT 5
