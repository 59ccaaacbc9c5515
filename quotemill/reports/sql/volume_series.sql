-- uses: named_prices
SELECT symbol, date, total_volume / 1e9 AS volume_billions
FROM named_prices
