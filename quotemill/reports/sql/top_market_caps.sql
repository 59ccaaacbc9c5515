-- uses: latest_shares
SELECT symbol, name, round(market_cap / 1e9, 2) AS market_cap_billions, round(price_usd, 2) AS price
FROM latest_shares
ORDER BY market_cap DESC NULLS LAST, symbol, crypto_id
LIMIT 5
