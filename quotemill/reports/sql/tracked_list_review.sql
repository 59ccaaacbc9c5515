-- uses: prices, assets
WITH caps AS (
    SELECT
        strftime(date, '%Y-%m') AS month, crypto_id,
        arg_max(market_cap, date) FILTER (market_cap IS NOT NULL) AS market_cap,
        dense_rank() OVER (ORDER BY month) AS review
    FROM prices SEMI JOIN assets USING (crypto_id)
    GROUP BY month, crypto_id
),
lists AS (
    SELECT review, crypto_id, (row_number() OVER largest)::INTEGER AS place
    FROM caps
    WHERE market_cap > 0
    WINDOW largest AS (PARTITION BY review ORDER BY market_cap DESC, crypto_id)
    QUALIFY place <= 50
),
members AS (
    FROM lists
    FULL JOIN (SELECT review + 1 AS review, crypto_id, place AS previous_place FROM lists) USING (review, crypto_id)
)
SELECT
    month, crypto_id, symbol, market_cap, place, previous_place,
    CASE WHEN place IS NULL THEN 'left' WHEN previous_place IS NULL THEN 'entered' ELSE 'stayed' END AS status
FROM members
JOIN (SELECT DISTINCT review, month FROM caps) USING (review)
JOIN assets USING (crypto_id)
LEFT JOIN caps USING (month, crypto_id)
