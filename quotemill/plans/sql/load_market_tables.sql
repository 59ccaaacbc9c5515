-- uses: assets, prices, daily_metrics
SELECT
    'cryptocurrencies' AS table_name, count(*) AS row_count, count(DISTINCT crypto_id) AS id_count,
    NULL::DATE AS min_date, NULL::DATE AS max_date
FROM assets
UNION ALL SELECT 'price_history', count(*), count(DISTINCT crypto_id), min(date), max(date) FROM prices
UNION ALL SELECT 'metrics', count(*), count(DISTINCT crypto_id), min(date), max(date) FROM daily_metrics
UNION ALL SELECT 'rejected_assets', count(*), count(DISTINCT id), NULL, NULL
    FROM raw_assets WHERE symbol || name IS NULL
UNION ALL SELECT 'rejected_quotes', count(*), count(DISTINCT crypto_id), min(date), max(date)
    FROM raw_quotes WHERE price IS NULL
