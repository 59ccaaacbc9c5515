-- uses: latest_shares
SELECT
    symbol, name, market_cap / 1e9 AS market_cap_billions, share AS share_pct,
    if(share > 2, printf('%.1f%%', round(share, 1)), '') AS share_label,
    symbol || ': ' || name || chr(10) || printf('($%.1fB)', round(market_cap_billions, 1) + 0) AS legend_label
FROM latest_shares
