-- uses: prices
SELECT crypto_id, date, price_usd, market_cap, total_volume
FROM prices
