SELECT
    info.response_id AS info_response_id, chart.response_id AS chart_response_id, run_id, crypto_id,
    (epoch_us(chart.fetched_at) - epoch_us(info.fetched_at)) / 1e6 AS gap_seconds
FROM api_responses AS info JOIN api_responses AS chart USING (run_id, crypto_id)
WHERE info.endpoint = 'info' AND chart.endpoint = 'market_chart'
    AND info.status < 400 AND chart.status < 400 AND abs(gap_seconds) <= 600
