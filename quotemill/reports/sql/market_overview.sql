-- uses: date_totals
SELECT
    assets AS total_cryptos_tracked, round(cap, 2) AS total_market_cap_billions,
    round(volume, 2) AS total_volume_24h_billions, round(price, 2) AS avg_price, date AS snapshot_date
FROM date_totals
WHERE age = 0
