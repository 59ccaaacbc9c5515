-- uses: named_prices
SELECT
    symbol, name, date, price_usd, market_cap, total_volume, daily_return, volatility_30d,
    NULL::INTEGER AS market_cap_rank
FROM named_prices
