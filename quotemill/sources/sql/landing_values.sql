-- Every landing line's needed fields in declared order, and whether its header and its numbers are sound.
-- uses: landing_records
WITH needed AS (
    SELECT
        *,
        if(
            file_name = 'crypto_info.csv',
            ['id', 'symbol', 'name', 'market_cap_rank', 'current_price', 'market_cap', 'total_volume'],
            ['crypto_id', 'date', 'price', 'market_cap', 'volume']
        ) AS names
    FROM landing_records
    WHERE file_name IN ('crypto_info.csv', 'price_history.csv')
),
picked AS (SELECT *, [nullif(fields[list_position(header, name)], '') FOR name IN names] AS texts FROM needed)
SELECT
    *,
    coalesce(list_has_all(header, names), false) AS header_ok,
    [TRY_CAST(nullif(text, 'NaN') AS DOUBLE) FOR text IN texts] AS numbers,
    len([
        text FOR text IN texts[if(file_name = 'crypto_info.csv', 4, 3):]
        IF text <> 'NaN'
            AND NOT (regexp_full_match(text, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')
                AND coalesce(isfinite(TRY_CAST(text AS DOUBLE)), false))
    ]) = 0 AS numbers_ok
FROM picked
