-- uses: date_totals
SELECT
    date, assets AS total_cryptos_tracked, cap AS total_market_cap_billions,
    volume AS total_volume_24h_billions, price AS avg_price
FROM date_totals
