-- Count, cap, volume and mean price of the known assets on each date.
-- uses: named_prices
SELECT date, age, count(*) AS assets, sum(market_cap) / 1e9 AS cap, sum(total_volume) / 1e9 AS volume,
    avg(price_usd) AS price
FROM named_prices
GROUP BY ALL
