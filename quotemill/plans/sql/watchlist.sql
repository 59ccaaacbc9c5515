-- The ids that the latest run tracks.
SELECT DISTINCT unnest(cryptos) AS crypto_id
FROM (FROM collection_runs ORDER BY started_at DESC, run_id DESC LIMIT 1)
