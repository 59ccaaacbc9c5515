-- uses: judged_responses
WITH tracked AS (SELECT DISTINCT run_id, days_of_history, unnest(cryptos) AS crypto_id FROM collection_runs),
expected AS (SELECT *, unnest(['info', 'market_chart']) AS endpoint FROM tracked WHERE crypto_id IS NOT NULL)
SELECT
    run_id, crypto_id, endpoint, days_of_history, count(response_id) AS attempts,
    last(status ORDER BY fetched_at, response_id) AS last_status,
    if(attempts = 0, 'not_attempted', last(reason ORDER BY fetched_at, response_id)) AS last_reason
FROM expected LEFT JOIN judged_responses USING (run_id, crypto_id, endpoint)
GROUP BY run_id, crypto_id, endpoint, days_of_history
HAVING count(reason) = attempts
