-- uses: landing_values, read_asset_csv, read_price_csv
WITH kept AS (
    SELECT * FROM read_price_csv QUALIFY line_id = max(line_id) OVER (PARTITION BY folder_id, crypto_id, date)
),
folders AS (
    SELECT
        folder_id,
        CASE
            WHEN NOT list_has_all(list(DISTINCT file_name), ['crypto_info.csv', 'price_history.csv'])
                THEN 'missing_file'
            WHEN folder_id IN (
                SELECT folder_id FROM landing_values WHERE NOT header_ok
                UNION SELECT folder_id FROM read_asset_csv WHERE problem IS NOT NULL
                UNION SELECT folder_id FROM read_price_csv WHERE problem IS NOT NULL
            ) THEN 'unreadable'
            WHEN folder_id IN (
                SELECT folder_id FROM read_asset_csv GROUP BY folder_id, id HAVING count(*) > 1
                UNION SELECT folder_id FROM read_asset_csv WHERE id || symbol || name IS NULL
                UNION SELECT folder_id FROM kept WHERE crypto_id IS NULL OR date IS NULL OR price IS NULL
            ) THEN 'constraint'
            ELSE 'loaded'
        END AS status
    FROM landing_lines
    GROUP BY folder_id
),
stored AS (
    SELECT folder_id, date, lag(price) OVER (PARTITION BY folder_id, crypto_id ORDER BY date) AS old_price
    FROM kept JOIN folders USING (folder_id)
    WHERE status = 'loaded'
)
SELECT
    folder_id, status,
    if(status = 'loaded', (SELECT count(*) FROM read_asset_csv WHERE folder_id = folders.folder_id), 0) AS asset_rows,
    count(date) AS price_rows, count(*) FILTER (old_price <> 0) AS metric_rows, min(date) AS min_date,
    max(date) AS max_date
FROM folders LEFT JOIN stored USING (folder_id)
GROUP BY folder_id, status
