-- Each price with its row number within its asset, and its move in dollars.
-- uses: prices
SELECT crypto_id, date, price_usd, row_number() OVER history AS number, price_usd - lag(price_usd) OVER history AS move
FROM prices
WINDOW history AS (PARTITION BY crypto_id ORDER BY date)
