-- uses: parse_market_chart
SELECT crypto_id, date, price AS price_usd, market_cap, volume AS total_volume, response_id
FROM parse_market_chart
WHERE price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crypto_id, date ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
