-- uses: price_changes
SELECT
    symbol, name, round(change, 2) AS performance_30d_pct, round(old_price, 2) AS price_30d_ago,
    round(new_price, 2) AS current_price, round(market_cap / 1e9, 2) AS market_cap_billions
FROM price_changes
WHERE days = 30
ORDER BY performance_30d_pct DESC NULLS LAST, symbol, crypto_id
LIMIT 10
