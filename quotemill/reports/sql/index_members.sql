-- The moves that count towards the cap-weighted market, with that market's change on their date.
-- uses: daily_moves
SELECT crypto_id, date, change, sum(change * old_cap) OVER day / sum(old_cap) OVER day AS market_change
FROM daily_moves
WHERE old_price > 0 AND old_cap > 0
WINDOW day AS (PARTITION BY date)
