SELECT
    crypto_id, strftime(date, '%Y-W%W') AS week,
    first(price ORDER BY date, seq) AS week_open, max(price) AS week_high, min(price) AS week_low,
    last(price ORDER BY date, seq) AS week_close, count(*) AS quote_count
FROM raw_quotes
WHERE price IS NOT NULL
GROUP BY ALL
