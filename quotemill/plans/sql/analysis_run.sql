-- uses: performers_summary, volatility_summary, dominance_summary, price_evolution, volatility_comparison
-- uses: return_correlation, dominance_shares, performance_comparison, volume_series
WITH headlines (dataset, figures) AS (
    SELECT 'performers_summary', list(perf_30d) FROM performers_summary
    UNION ALL SELECT 'volatility_summary', list(volatilite_moy) FROM volatility_summary
    UNION ALL SELECT 'dominance_summary', list(dominance_pct) FROM dominance_summary
    UNION ALL SELECT 'price_evolution', list(price_normalized) FROM price_evolution
    UNION ALL SELECT 'volatility_comparison', list(avg_volatility) FROM volatility_comparison
    UNION ALL SELECT 'return_correlation', list(correlation) FROM return_correlation
    UNION ALL SELECT 'dominance_shares', list(share_pct) FROM dominance_shares
    UNION ALL SELECT 'performance_comparison', list(performance_30d) FROM performance_comparison
    UNION ALL SELECT 'volume_series', list(volume_billions) FROM volume_series
)
SELECT
    dataset, coalesce(len(figures), 0) AS row_count, coalesce(len(figures) - list_count(figures), 0) AS null_count,
    list_min(figures) AS min_value, list_max(figures) AS max_value
FROM headlines
