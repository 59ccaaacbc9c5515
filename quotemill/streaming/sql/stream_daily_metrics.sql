-- uses: daily_metrics
SELECT * EXCLUDE (market_cap_rank)
FROM daily_metrics
