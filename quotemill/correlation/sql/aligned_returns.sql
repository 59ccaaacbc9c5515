-- uses: tracked_prices
WITH carried AS (
    SELECT run_id, crypto_id, date, last_value(price_usd IGNORE NULLS) OVER series AS price
    FROM (SELECT DISTINCT run_id, date FROM tracked_prices)
    JOIN (SELECT DISTINCT run_id, crypto_id FROM tracked_prices) USING (run_id)
    LEFT JOIN tracked_prices USING (run_id, date, crypto_id)
    WINDOW series AS (PARTITION BY run_id, crypto_id ORDER BY date)
),
changes AS (
    SELECT run_id, crypto_id, date, price / nullif(lag(price) OVER series, 0) - 1 AS aligned_return
    FROM carried
    WINDOW series AS (PARTITION BY run_id, crypto_id ORDER BY date)
)
SELECT *
FROM changes
QUALIFY bool_and(aligned_return IS NOT NULL) OVER (PARTITION BY run_id, date)
