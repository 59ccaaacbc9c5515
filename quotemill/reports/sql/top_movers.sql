-- uses: daily_moves
SELECT
    symbol, name, round(old_price, 2) AS price_24h_ago, round(price_usd, 2) AS current_price,
    round(change, 2) AS change_24h_pct, movement_indicator
FROM daily_moves
WHERE age = 0
