-- Per asset, the newest sound document.
-- uses: parse_asset_info
SELECT id AS crypto_id, symbol, name
FROM parse_asset_info
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
