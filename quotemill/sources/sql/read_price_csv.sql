-- uses: landing_values
WITH judged AS (
    SELECT
        line_id, folder_id,
        CASE
            WHEN NOT header_ok THEN 'header'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'field_count'
            WHEN texts[2] IS NOT NULL AND NOT (
                regexp_full_match(texts[2], '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                AND try_strptime(texts[2], ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
            ) THEN 'date'
            WHEN NOT numbers_ok THEN 'number'
        END AS problem,
        if(problem IS NULL, texts, NULL) AS text, if(problem IS NULL, numbers, NULL) AS number
    FROM landing_values
    WHERE file_name = 'price_history.csv' AND NOT is_header AND line <> ''
)
SELECT
    line_id, folder_id, text[1] AS crypto_id, text[2][:10]::DATE AS date,
    number[3] AS price, number[4] AS market_cap, number[5] AS volume, problem
FROM judged
