-- uses: prices, top_performers, volatility_ranking, volume_ranking, market_dominance, return_distribution
-- uses: weekly_trends, risk_return, moving_average_signal, market_overview, top_movers
WITH headlines (report, figures) AS (
    SELECT 'top_performers', list(performance_30d_pct) FROM top_performers
    UNION ALL SELECT 'volatility_ranking', list(avg_volatility_30d) FROM volatility_ranking
    UNION ALL SELECT 'volume_ranking', list(avg_volume_30d_billions) FROM volume_ranking
    UNION ALL SELECT 'market_dominance', list(dominance_pct) FROM market_dominance
    UNION ALL SELECT 'return_distribution', list(avg_daily_return_pct) FROM return_distribution
    UNION ALL SELECT 'weekly_trends', list(weekly_range_pct) FROM weekly_trends
    UNION ALL SELECT 'risk_return', list(risk_return_ratio) FROM risk_return
    UNION ALL SELECT 'moving_average_signal', list(vs_ma30_pct) FROM moving_average_signal
    UNION ALL SELECT 'market_overview', list(total_market_cap_billions) FROM market_overview
    UNION ALL SELECT 'top_movers', list(change_24h_pct) FROM top_movers
)
SELECT
    report, (SELECT max(date) FROM prices) AS as_of,
    coalesce(len(figures), 0) AS row_count, coalesce(len(figures) - list_count(figures), 0) AS null_count,
    list_min(figures) AS min_value, list_max(figures) AS max_value
FROM headlines
