-- The measured prices of known assets, with symbol and name.
-- uses: measured_prices, assets
SELECT measured_prices.*, symbol, name
FROM measured_prices JOIN assets USING (crypto_id)
