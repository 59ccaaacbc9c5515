-- uses: latest_shares
SELECT symbol, name, round(market_cap / 1e9, 2) AS market_cap_billions, round(share, 2) AS dominance_pct
FROM latest_shares
