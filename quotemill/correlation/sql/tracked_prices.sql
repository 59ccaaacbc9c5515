-- The prices of the known assets that each run tracks.
-- uses: prices, assets
SELECT run_id, crypto_id, symbol, date, price_usd
FROM (SELECT DISTINCT run_id, unnest(cryptos) AS crypto_id FROM collection_runs)
JOIN assets USING (crypto_id)
JOIN prices USING (crypto_id)
