-- uses: assets
SELECT crypto_id, raw.symbol, raw.name, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM raw_assets AS raw JOIN assets ON id = crypto_id
WHERE raw.symbol || raw.name IS NOT NULL AND (raw.symbol <> assets.symbol OR raw.name <> assets.name)
GROUP BY ALL
