SELECT
    crypto_id, date, count(*) AS quote_count, count(DISTINCT price) AS distinct_prices,
    first(price ORDER BY seq) FILTER (price IS NOT NULL) AS first_price,
    last(price ORDER BY seq) FILTER (price IS NOT NULL) AS kept_price,
    (kept_price - first_price) / nullif(first_price, 0) * 100 AS revision_pct,
    (make_timestamp(last(epoch_us(fetched_at) ORDER BY seq) FILTER (price IS NOT NULL))::DATE - date)::INTEGER
        AS days_late
FROM raw_quotes
GROUP BY crypto_id, date
HAVING quote_count > 1
