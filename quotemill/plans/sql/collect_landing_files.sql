-- uses: judged_responses
WITH good AS (SELECT * FROM judged_responses WHERE reason IS NULL)
SELECT
    run_id,
    strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%dT%H:%M:%S.%f') AS collection_date,
    count(*) FILTER (endpoint = 'info') AS cryptos_count,
    days_of_history,
    coalesce(sum(json_array_length(doc, 'prices')) FILTER (endpoint = 'market_chart'), 0)::BIGINT AS data_points,
    cryptos
FROM collection_runs LEFT JOIN good USING (run_id)
GROUP BY run_id, started_at, days_of_history, cryptos
