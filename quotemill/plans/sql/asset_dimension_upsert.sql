-- uses: assets, parse_asset_info
WITH incoming AS (
    SELECT id AS crypto_id, symbol, name, fetched_at
    FROM parse_asset_info
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
),
compared AS (
    SELECT
        crypto_id, old.symbol AS old_symbol, old.name AS old_name, new.symbol AS new_symbol, new.name AS new_name,
        CASE
            WHEN old_symbol IS NULL THEN 'inserted'
            WHEN fetched_at > described_at AND (old_symbol <> new_symbol OR old_name <> new_name) THEN 'updated'
            ELSE 'unchanged'
        END AS action
    FROM assets AS old FULL JOIN incoming AS new USING (crypto_id)
)
SELECT
    crypto_id,
    if(action = 'unchanged', old_symbol, new_symbol) AS symbol,
    if(action = 'unchanged', old_name, new_name) AS name,
    action,
    if(action = 'updated', old_symbol, NULL) AS previous_symbol,
    if(action = 'updated', old_name, NULL) AS previous_name
FROM compared
