-- uses: load_landing_folders
WITH accepted AS (
    SELECT folder_id, row_number() OVER (ORDER BY max_date NULLS FIRST, folder_id) AS newness
    FROM load_landing_folders
    WHERE status = 'loaded'
),
kept AS (
    SELECT * FROM read_price_csv JOIN accepted USING (folder_id)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY folder_id, crypto_id, date)
),
winners AS (
    SELECT *, count(*) OVER same_day AS folder_count, count(DISTINCT price) OVER same_day AS distinct_prices
    FROM kept
    WINDOW same_day AS (PARTITION BY crypto_id, date)
    QUALIFY newness = max(newness) OVER same_day
),
symbols AS (
    SELECT id AS crypto_id, arg_max(symbol, newness) AS symbol
    FROM read_asset_csv JOIN accepted USING (folder_id)
    GROUP BY id
)
SELECT
    crypto_id, date, symbol, price AS price_usd, market_cap, volume AS total_volume,
    (price / nullif(lag(price) OVER (PARTITION BY crypto_id ORDER BY date), 0) - 1) * 100 AS daily_return,
    folder_id, folder_count, distinct_prices
FROM winners LEFT JOIN symbols USING (crypto_id)
