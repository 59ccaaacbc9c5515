-- uses: latest_shares
SELECT symbol, round(market_cap / 1e9, 2) AS cap_milliards, round(share, 2) AS dominance_pct
FROM latest_shares
ORDER BY dominance_pct DESC NULLS LAST, symbol, crypto_id
LIMIT 5
