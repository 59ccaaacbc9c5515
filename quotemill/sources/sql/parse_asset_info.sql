-- uses: judged_responses
SELECT
    response_id, fetched_at, doc ->> 'id' AS id, upper(doc ->> 'symbol') AS symbol, doc ->> 'name' AS name,
    TRY_CAST(regexp_extract((doc -> 'market_cap_rank')::VARCHAR, '^-?\d+(\.0+)?$') AS INTEGER) AS market_cap_rank,
    (doc ->> '$.market_data.current_price.usd')::DOUBLE AS current_price,
    (doc ->> '$.market_data.market_cap.usd')::DOUBLE AS market_cap,
    (doc ->> '$.market_data.total_volume.usd')::DOUBLE AS total_volume
FROM judged_responses
WHERE endpoint = 'info' AND reason IS NULL
