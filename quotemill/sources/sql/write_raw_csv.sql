SELECT
    'asset' AS kind, seq, nullif(id, '') AS crypto_id, nullif(symbol, '') AS symbol, nullif(name, '') AS name,
    market_cap_rank, NULL::DATE AS date, current_price AS price, market_cap, total_volume AS volume
FROM raw_assets
UNION ALL
SELECT 'quote', seq, nullif(crypto_id, ''), NULL, NULL, NULL, date, price, market_cap, volume
FROM raw_quotes
