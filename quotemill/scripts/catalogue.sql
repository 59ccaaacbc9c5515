-- The ten standard reports in Spark SQL. Copy this file, edit it, and run it with `quotemill script`.
--
-- Statements may name the tables cryptocurrencies, price_history and metrics, the stored views, and any view
-- that an earlier statement defines. They also have:
--   latest_date       the last date with a price, on which snapshots are taken
--   as_of             the reporting date, from which trailing periods count back, their first day included
--   week_label(date)  text like 2025-W06, for weeks that start on Monday
--
-- Figures are rounded for reading, but labels follow the unrounded values. Adding 0 turns -0.0 into 0.0.

-- 1. Top performers: the ten best price changes over exactly 30 days.
WITH ends AS (
    SELECT crypto_id,
           max(price_usd) FILTER (WHERE date < latest_date) AS old_price,
           max(price_usd) FILTER (WHERE date = latest_date) AS new_price,
           max(market_cap) FILTER (WHERE date = latest_date) AS cap
    FROM price_history
    WHERE date IN (latest_date - 30, latest_date)
    GROUP BY crypto_id
    HAVING count(*) = 2
)
SELECT symbol, name,
       round(try_divide(new_price - old_price, old_price) * 100, 2) + 0 AS performance_30d_pct,
       round(old_price, 2) + 0 AS price_30d_ago,
       round(new_price, 2) + 0 AS current_price,
       round(cap / 1e9, 2) + 0 AS market_cap_billions
FROM ends JOIN cryptocurrencies USING (crypto_id)
ORDER BY performance_30d_pct DESC, symbol, crypto_id
LIMIT 10;

-- 2. Volatility ranking: 30-row volatility over 90 days, with a risk class.
WITH swings AS (
    SELECT symbol, name, avg(volatility_30d) AS mean, min(volatility_30d) AS low, max(volatility_30d) AS high
    FROM metrics JOIN cryptocurrencies USING (crypto_id)
    WHERE date >= as_of - 90
    GROUP BY symbol, name
)
SELECT symbol, name,
       round(mean, 2) AS avg_volatility_30d, round(low, 2) AS min_volatility, round(high, 2) AS max_volatility,
       CASE WHEN mean > 5 THEN 'Très volatile'
            WHEN mean > 3 THEN 'Volatile'
            WHEN mean > 1.5 THEN 'Modérément volatile'
            ELSE 'Peu volatile' END AS risk_category
FROM swings
ORDER BY avg_volatility_30d DESC, symbol, name;

-- 3. Volume ranking: the fifteen most traded assets over 30 days.
WITH trading AS (
    SELECT symbol, name, avg(total_volume) AS mean, max(total_volume) AS high, min(total_volume) AS low, count(*) AS n
    FROM price_history JOIN cryptocurrencies USING (crypto_id)
    WHERE date >= as_of - 30
    GROUP BY symbol, name
)
SELECT symbol, name,
       round(mean / 1e9, 2) + 0 AS avg_volume_30d_billions,
       round(high / 1e9, 2) + 0 AS max_volume_billions,
       round(low / 1e9, 2) + 0 AS min_volume_billions,
       n AS days_tracked
FROM trading
ORDER BY avg_volume_30d_billions DESC, symbol, name
LIMIT 15;

-- 4. Market dominance: each asset's share of the total cap. A window would gather all assets in one task.
WITH snapshot AS (
    SELECT crypto_id, symbol, name, market_cap
    FROM price_history JOIN cryptocurrencies USING (crypto_id)
    WHERE date = latest_date
)
SELECT symbol, name,
       round(market_cap / 1e9, 2) + 0 AS market_cap_billions,
       round(try_divide(market_cap, (SELECT sum(market_cap) FROM snapshot)) * 100, 2) + 0 AS dominance_pct
FROM snapshot
ORDER BY dominance_pct DESC, symbol, crypto_id;

-- 5. Return distribution: mean, worst and best day per symbol over 90 days, and the share of rising days.
WITH returns AS (
    SELECT symbol, count(*) AS n, count_if(daily_return > 0) AS rising,
           avg(daily_return) AS mean, min(daily_return) AS worst, max(daily_return) AS best
    FROM metrics JOIN cryptocurrencies USING (crypto_id)
    WHERE date >= as_of - 90
    GROUP BY symbol
)
SELECT symbol, n AS days_tracked,
       round(mean, 2) + 0 AS avg_daily_return_pct,
       round(worst, 2) + 0 AS worst_day_pct,
       round(best, 2) + 0 AS best_day_pct,
       round(rising * 100 / n, 1) AS positive_days_pct
FROM returns
ORDER BY avg_daily_return_pct DESC, symbol;

-- 6. Weekly trends: low, high, mean and range per symbol and week over 60 days.
WITH weeks AS (
    SELECT symbol, week, min(price_usd) AS low, max(price_usd) AS high, avg(price_usd) AS mean
    FROM (SELECT *, week_label(date) AS week FROM price_history WHERE date >= as_of - 60)
    JOIN cryptocurrencies USING (crypto_id)
    GROUP BY symbol, week
)
SELECT symbol, week,
       round(low, 2) + 0 AS week_low, round(high, 2) + 0 AS week_high, round(mean, 2) + 0 AS week_avg,
       round(try_divide(high - low, low) * 100, 2) + 0 AS weekly_range_pct
FROM weeks
ORDER BY week DESC, symbol;

-- 7. Risk and return: mean daily return per unit of mean volatility over 90 days, with a rating.
WITH means AS (
    SELECT symbol, name, avg(daily_return) AS gain, avg(volatility_30d) AS risk, try_divide(gain, risk) AS ratio
    FROM metrics JOIN cryptocurrencies USING (crypto_id)
    WHERE date >= as_of - 90
    GROUP BY symbol, name
)
SELECT symbol, name,
       round(gain, 2) + 0 AS avg_daily_return_pct,
       round(risk, 2) AS avg_volatility_pct,
       round(ratio, 3) + 0 AS risk_return_ratio,
       CASE WHEN ratio > 0.5 THEN 'Excellent'
            WHEN ratio > 0.2 THEN 'Bon'
            WHEN ratio > 0 THEN 'Moyen'
            ELSE 'Faible' END AS risk_adjusted_rating
FROM means
WHERE risk > 0
ORDER BY risk_return_ratio DESC, symbol, name;

-- 8. Moving-average signal: the latest price against its means over 7 and 30 days.
-- The mean of equal prices can be off in its last digit, so a frozen price is its own mean.
WITH periods AS (
    SELECT crypto_id,
           if(date = latest_date, price_usd, NULL) AS at_end,
           if(date >= as_of - 7, price_usd, NULL) AS in_week,
           if(date >= as_of - 30, price_usd, NULL) AS in_month
    FROM price_history
    WHERE date >= least(latest_date, as_of - 30)
), means AS (
    SELECT crypto_id, max(at_end) AS price,
           if(min(in_week) < max(in_week), avg(in_week), min(in_week)) AS short_mean,
           if(min(in_month) < max(in_month), avg(in_month), min(in_month)) AS long_mean
    FROM periods
    GROUP BY crypto_id
)
SELECT symbol, name,
       round(price, 2) + 0 AS current_price,
       round(short_mean, 2) + 0 AS ma_7_days,
       round(long_mean, 2) + 0 AS ma_30_days,
       round(try_divide(price - short_mean, short_mean) * 100, 2) + 0 AS vs_ma7_pct,
       round(try_divide(price - long_mean, long_mean) * 100, 2) + 0 AS vs_ma30_pct,
       CASE WHEN price > short_mean AND price > long_mean THEN 'Bullish'
            WHEN price < short_mean AND price < long_mean THEN 'Bearish'
            ELSE 'Neutre' END AS trend_signal
FROM means JOIN cryptocurrencies USING (crypto_id)
WHERE price IS NOT NULL
ORDER BY symbol, crypto_id;

-- 9. Market overview: the whole market on the latest date in one row.
SELECT count(*) AS total_cryptos_tracked,
       round(sum(market_cap) / 1e9, 2) + 0 AS total_market_cap_billions,
       round(sum(total_volume) / 1e9, 2) + 0 AS total_volume_24h_billions,
       round(avg(price_usd), 2) + 0 AS avg_price,
       date AS snapshot_date
FROM price_history SEMI JOIN cryptocurrencies USING (crypto_id)
WHERE date = latest_date
GROUP BY date;

-- 10. Top movers: every asset's change since the day before, from strongest rise to strongest fall.
WITH moves AS (
    SELECT crypto_id, min_by(price_usd, date) AS old_price, max_by(price_usd, date) AS new_price,
           try_divide(new_price - old_price, old_price) * 100 AS change
    FROM price_history
    WHERE date >= latest_date - 1
    GROUP BY crypto_id
    HAVING count(*) = 2
)
SELECT symbol, name,
       round(old_price, 2) + 0 AS price_24h_ago,
       round(new_price, 2) + 0 AS current_price,
       round(change, 2) + 0 AS change_24h_pct,
       CASE WHEN change > 10 THEN '🚀 Strong Up'
            WHEN change > 5 THEN '📈 Up'
            WHEN change > -5 THEN '➡️ Stable'
            WHEN change > -10 THEN '📉 Down'
            ELSE '💥 Strong Down' END AS movement_indicator
FROM moves JOIN cryptocurrencies USING (crypto_id)
ORDER BY change_24h_pct DESC, symbol, crypto_id;
