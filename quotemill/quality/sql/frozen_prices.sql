-- uses: numbered_prices
WITH islands AS (
    SELECT *, number - row_number() OVER (PARTITION BY crypto_id, price_usd ORDER BY date) AS island
    FROM numbered_prices
    QUALIFY count(DISTINCT price_usd) OVER (PARTITION BY crypto_id) > 1
)
SELECT crypto_id, min(date) AS first_date, max(date) AS last_date, count(*) AS price_rows, price_usd
FROM islands
GROUP BY crypto_id, price_usd, island
HAVING price_rows >= 5
