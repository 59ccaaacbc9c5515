-- uses: named_prices
SELECT
    symbol,
    count(*) AS days_tracked,
    round(avg(daily_return), 2) AS avg_daily_return_pct,
    round(min(daily_return), 2) AS worst_day_pct,
    round(max(daily_return), 2) AS best_day_pct,
    round(100 * count(*) FILTER (daily_return > 0) / days_tracked, 1) AS positive_days_pct
FROM named_prices
WHERE age <= 90 AND daily_return IS NOT NULL
GROUP BY symbol
