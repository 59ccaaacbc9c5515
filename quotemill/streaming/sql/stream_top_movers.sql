-- uses: daily_moves, prices
SELECT
    crypto_id, symbol, name, date, old_price AS price_24h_ago, price_usd AS current_price,
    change AS change_24h_pct, movement_indicator
FROM daily_moves
WHERE date = (SELECT max(date) FROM prices WHERE crypto_id = daily_moves.crypto_id)
