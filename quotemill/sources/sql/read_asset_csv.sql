-- uses: landing_values
WITH judged AS (
    SELECT
        line_id, folder_id,
        CASE
            WHEN NOT header_ok THEN 'header'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'field_count'
            WHEN NOT numbers_ok OR numbers[4] IS DISTINCT FROM TRY_CAST(numbers[4] AS INTEGER) THEN 'number'
        END AS problem,
        if(problem IS NULL, texts, NULL) AS text, if(problem IS NULL, numbers, NULL) AS number
    FROM landing_values
    WHERE file_name = 'crypto_info.csv' AND NOT is_header AND line <> ''
)
SELECT
    line_id, folder_id, text[1] AS id, text[2] AS symbol, text[3] AS name, number[4]::INTEGER AS market_cap_rank,
    number[5] AS current_price, number[6] AS market_cap, number[7] AS total_volume, problem
FROM judged
