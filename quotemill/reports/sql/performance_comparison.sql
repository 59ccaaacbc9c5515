-- uses: price_changes
SELECT symbol, round(change, 2) AS performance_30d, coalesce(performance_30d > 0, false) AS is_gain
FROM price_changes
WHERE days = 30
