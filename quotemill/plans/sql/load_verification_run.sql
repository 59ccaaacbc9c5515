-- uses: assets, prices, daily_metrics, vw_price_analysis, latest_shares, symbol_volatilities
WITH ranked (section, place, label, date, value) AS (
    SELECT 'table_counts', 1, 'cryptocurrencies', NULL::DATE, count(*)::DOUBLE FROM assets
    UNION ALL SELECT 'table_counts', 2, 'price_history', NULL, count(*) FROM prices
    UNION ALL SELECT 'table_counts', 3, 'metrics', NULL, count(*) FROM daily_metrics
    UNION ALL SELECT 'date_range', 1, 'min_date', min(date), NULL FROM prices
    UNION ALL SELECT 'date_range', 2, 'max_date', max(date), NULL FROM prices
    UNION ALL
    SELECT
        'preview',
        row_number() OVER (ORDER BY date DESC, symbol, name, price_usd),
        symbol, date, price_usd
    FROM vw_price_analysis
    UNION ALL
    SELECT
        'top_market_caps',
        row_number() OVER (ORDER BY market_cap DESC NULLS LAST, symbol, crypto_id),
        symbol, NULL, round(market_cap / 1e9, 2)
    FROM latest_shares
    UNION ALL
    SELECT 'most_volatile', row_number() OVER (ORDER BY round(mean, 2) DESC, symbol), symbol, NULL, round(mean, 2)
    FROM symbol_volatilities
)
SELECT section, place::INTEGER AS place, label, date, value
FROM ranked
WHERE place <= if(section = 'most_volatile', 3, 5)
