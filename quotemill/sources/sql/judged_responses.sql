-- Every response with its body as a JSON document, and the reason for refusing it.
WITH documents AS (SELECT *, TRY_CAST(if(json_valid(body), body, NULL) AS JSON) AS doc FROM api_responses)
SELECT
    *,
    CASE
        WHEN status IS NULL OR status >= 400 THEN 'request_failed'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN endpoint = 'info'
            AND json_type(doc, ['id', 'symbol', 'name']) IS NOT DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR']
            AND list_bool_and([
                coalesce(json_type(doc, '$.market_data.' || figure || '.usd'), '')
                    IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
                FOR figure IN ['current_price', 'market_cap', 'total_volume']
            ])
            THEN NULL
        WHEN endpoint = 'market_chart'
            AND json_type(doc, ['prices', 'market_caps', 'total_volumes'])
                IS NOT DISTINCT FROM ['ARRAY', 'ARRAY', 'ARRAY']
            AND len([
                pair FOR pair IN (doc -> '$.prices[*]') || (doc -> '$.market_caps[*]') || (doc -> '$.total_volumes[*]')
                IF NOT regexp_full_match(coalesce(pair::VARCHAR, ''), '\[[-+.\deE]+,([-+.\deE]+|null)\]')
            ]) = 0
            THEN if(list_unique(json_array_length(doc, ['prices', 'market_caps', 'total_volumes'])) > 1,
                'unequal_arrays', NULL)
        ELSE 'bad_shape'
    END AS reason
FROM documents
