WITH kept AS (SELECT * FROM raw_quotes QUALIFY seq = max(seq) OVER (PARTITION BY crypto_id, date)),
counts (table_name, rule, violations) AS (
    SELECT 'cryptocurrencies', 'key_unique', count(id) - count(DISTINCT id) FROM raw_assets
    UNION ALL SELECT 'cryptocurrencies', 'key_not_null', count(*) - count(id) FROM raw_assets
    UNION ALL SELECT 'cryptocurrencies', 'symbol_not_null', count(*) - count(symbol) FROM raw_assets
    UNION ALL SELECT 'cryptocurrencies', 'name_not_null', count(*) - count(name) FROM raw_assets
    UNION ALL SELECT 'price_history', 'key_unique', count(*) - count(DISTINCT (crypto_id, date)) FROM kept
    UNION ALL SELECT 'price_history', 'key_not_null', count(*) FILTER (crypto_id IS NULL OR date IS NULL) FROM kept
    UNION ALL SELECT 'price_history', 'price_not_null', count(*) - count(price) FROM kept
)
SELECT *, max(violations) OVER () = 0 AS load_allowed
FROM counts
