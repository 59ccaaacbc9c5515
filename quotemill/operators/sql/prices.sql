-- Per asset and date, the last quote that has a price.
SELECT crypto_id, date, price AS price_usd, market_cap, volume AS total_volume
FROM raw_quotes
WHERE price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crypto_id, date ORDER BY seq DESC) = 1
