-- uses: prices as market_prices, assets, watchlist
SELECT * FROM market_prices SEMI JOIN watchlist USING (crypto_id) SEMI JOIN assets USING (crypto_id)
