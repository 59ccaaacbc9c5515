SELECT
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, endpoint, count(*) AS requests,
    count(*) FILTER (status < 400) AS answered,
    count(*) FILTER (status = 429) AS rate_limited,
    count(*) FILTER (status IS NULL) AS timed_out,
    requests - answered - rate_limited - timed_out AS other_errors
FROM (SELECT DISTINCT run_id, crypto_id, endpoint, fetched_at, status FROM api_responses)
GROUP BY hour_start, endpoint
