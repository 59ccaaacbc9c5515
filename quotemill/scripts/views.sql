-- The views of this location, in Spark SQL. They store no rows, so they follow every update of the tables.
-- Add your own below: every later session finds them by name, and a new load leaves this file as it is.

CREATE OR REPLACE VIEW vw_price_analysis
COMMENT 'Every price of a known asset with its names, return and volatility' AS
SELECT symbol, name, date, price_usd, market_cap, total_volume, daily_return, volatility_30d, market_cap_rank
FROM price_history
LEFT JOIN metrics USING (crypto_id, date)
JOIN cryptocurrencies USING (crypto_id)
ORDER BY date DESC, symbol, crypto_id;

CREATE OR REPLACE VIEW vw_monthly_performance
COMMENT 'Low, high, mean, range and traded volume per symbol, name and calendar month' AS
SELECT symbol, name, month, min_price, max_price, avg_price,
       try_divide(max_price - min_price, min_price) * 100 AS monthly_range_pct, total_volume_month
FROM (
    SELECT symbol, name, substring_index(string(first_day), '-', 2) AS month,
           min(low) AS min_price, max(high) AS max_price, try_divide(sum(price_sum), sum(price_count)) AS avg_price,
           sum(volume) AS total_volume_month
    FROM (
        SELECT crypto_id, trunc(date, 'month') AS first_day, min(price_usd) AS low, max(price_usd) AS high,
               sum(price_usd) AS price_sum, count(price_usd) AS price_count, sum(total_volume) AS volume
        FROM price_history
        GROUP BY ALL
    )
    JOIN cryptocurrencies USING (crypto_id)
    GROUP BY ALL
)
ORDER BY month DESC, symbol, name;
