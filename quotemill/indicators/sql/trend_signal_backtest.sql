-- uses: trend_signal_changes
SELECT
    strftime(date, '%Y-%m') AS month, trend_signal, count(*) AS signals, count(next_7d_pct) AS outcomes,
    100 * avg((next_7d_pct > 0)::INTEGER) AS rose_pct, 100 * avg((next_7d_pct < 0)::INTEGER) AS fell_pct
FROM trend_signal_changes
GROUP BY ALL
