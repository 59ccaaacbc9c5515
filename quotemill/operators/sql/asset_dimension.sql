-- uses: assets
SELECT crypto_id, symbol, name, TIMESTAMPTZ '2025-03-01 00:00:00+00' AS created_at
FROM assets
