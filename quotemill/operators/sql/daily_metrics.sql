-- uses: measured_prices
SELECT
    crypto_id, date, daily_return, volatility_7d, volatility_30d, volume_change_24h,
    NULL::INTEGER AS market_cap_rank
FROM measured_prices
WHERE daily_return IS NOT NULL
