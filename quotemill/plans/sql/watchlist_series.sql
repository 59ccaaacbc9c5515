-- uses: watchlist_prices as prices
SELECT 0 AS run_id, crypto_id, symbol, date, price_usd FROM prices JOIN assets USING (crypto_id)
