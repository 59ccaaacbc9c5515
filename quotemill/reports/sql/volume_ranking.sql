-- uses: named_prices
SELECT
    symbol, name,
    round(avg(total_volume) / 1e9, 2) AS avg_volume_30d_billions,
    round(max(total_volume) / 1e9, 2) AS max_volume_billions,
    round(min(total_volume) / 1e9, 2) AS min_volume_billions,
    count(*) AS days_tracked
FROM named_prices
WHERE age <= 30
GROUP BY ALL
ORDER BY avg_volume_30d_billions DESC NULLS LAST, symbol, name
LIMIT 15
