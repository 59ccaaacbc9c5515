-- uses: named_prices
WITH weeks AS (
    SELECT symbol, strftime(date, '%Y-W%W') AS week, min(price_usd) AS low, max(price_usd) AS high,
        avg(price_usd) AS mean
    FROM named_prices
    WHERE age <= 60
    GROUP BY ALL
)
SELECT
    symbol, week, round(low, 2) AS week_low, round(high, 2) AS week_high, round(mean, 2) AS week_avg,
    round((high - low) / nullif(low, 0) * 100, 2) AS weekly_range_pct
FROM weeks
