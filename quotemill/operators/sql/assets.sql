-- Per asset, the last description that has a symbol and a name.
SELECT id AS crypto_id, symbol, name, current_price AS described_price, fetched_at AS described_at
FROM raw_assets
WHERE symbol IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
