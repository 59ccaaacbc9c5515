-- uses: named_prices
SELECT crypto_id, symbol, name, date, price_usd, market_cap, total_volume
FROM named_prices
WHERE 'ZRVN' IN (crypto_id, symbol)
