SELECT seq, name, symbol, current_price, market_cap
FROM raw_assets
WHERE market_cap IS NOT NULL
ORDER BY market_cap DESC, seq
LIMIT 5
