-- uses: judged_responses
WITH points AS (
    SELECT
        response_id, crypto_id, fetched_at,
        unnest(range(json_array_length(doc, 'prices')::BIGINT)) AS position,
        unnest((doc -> 'prices')::DOUBLE[][]) AS price_pair,
        unnest((doc -> 'market_caps')::DOUBLE[][]) AS cap_pair,
        unnest((doc -> 'total_volumes')::DOUBLE[][]) AS volume_pair
    FROM judged_responses
    WHERE endpoint = 'market_chart' AND reason IS NULL
)
SELECT
    response_id, position::INTEGER AS position, crypto_id, fetched_at, epoch_ms(price_pair[1]::BIGINT)::DATE AS date,
    price_pair[2] AS price, cap_pair[2] AS market_cap, volume_pair[2] AS volume
FROM points
