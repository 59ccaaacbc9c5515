-- uses: watchlist_series as tracked_prices
-- uses: performers_summary, volatility_summary, dominance_summary, price_evolution, volatility_comparison
-- uses: return_correlation, dominance_shares, performance_comparison, volume_series
SELECT
    'return_correlation' AS dataset, symbol_a AS symbol, symbol_b AS other_symbol, NULL::DATE AS date,
    correlation AS value
FROM return_correlation
UNION ALL SELECT 'performers_summary', symbol, NULL, NULL, perf_30d FROM performers_summary
UNION ALL SELECT 'volatility_summary', symbol, NULL, NULL, volatilite_moy FROM volatility_summary
UNION ALL SELECT 'dominance_summary', symbol, NULL, NULL, dominance_pct FROM dominance_summary
UNION ALL SELECT 'price_evolution', symbol, NULL, date, price_normalized FROM price_evolution
UNION ALL SELECT 'volatility_comparison', symbol, NULL, NULL, avg_volatility FROM volatility_comparison
UNION ALL SELECT 'dominance_shares', symbol, NULL, NULL, share_pct FROM dominance_shares
UNION ALL SELECT 'performance_comparison', symbol, NULL, NULL, performance_30d FROM performance_comparison
UNION ALL SELECT 'volume_series', symbol, NULL, date, volume_billions FROM volume_series
