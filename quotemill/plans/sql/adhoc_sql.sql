-- uses: vw_price_analysis
SELECT *
FROM vw_price_analysis
ORDER BY
    date DESC, symbol, name, price_usd,
    market_cap NULLS FIRST, total_volume NULLS FIRST, daily_return NULLS FIRST, volatility_30d NULLS FIRST
LIMIT 10
