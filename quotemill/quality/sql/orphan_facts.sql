-- uses: prices, daily_metrics, assets
SELECT 'price_history' AS table_name, crypto_id, count(*) AS row_count
FROM prices ANTI JOIN assets USING (crypto_id)
GROUP BY crypto_id
UNION ALL
SELECT 'metrics', crypto_id, count(*)
FROM daily_metrics ANTI JOIN assets USING (crypto_id)
GROUP BY crypto_id
