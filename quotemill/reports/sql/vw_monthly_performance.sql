-- uses: named_prices
SELECT
    symbol, name, strftime(date, '%Y-%m') AS month,
    min(price_usd) AS min_price, max(price_usd) AS max_price, avg(price_usd) AS avg_price,
    (max_price - min_price) / nullif(min_price, 0) * 100 AS monthly_range_pct,
    sum(total_volume) AS total_volume_month
FROM named_prices
GROUP BY symbol, name, month
