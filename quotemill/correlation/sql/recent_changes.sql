-- The last 90 daily changes of every asset that spans them and moves, with prices carried over gaps.
-- uses: measured_prices
WITH positive AS (SELECT crypto_id, age, price_usd FROM measured_prices WHERE price_usd > 0),
days AS (
    SELECT crypto_id, unnest(range(91)) AS age FROM positive GROUP BY crypto_id HAVING min(age) = 0 AND max(age) >= 90
),
changes AS (
    SELECT days.*, price_usd / lead(price_usd) OVER (PARTITION BY days.crypto_id ORDER BY days.age) - 1 AS change
    FROM days ASOF JOIN positive ON days.crypto_id = positive.crypto_id AND days.age <= positive.age
)
SELECT *
FROM changes
WHERE age < 90
QUALIFY min(change) OVER (PARTITION BY crypto_id) < max(change) OVER (PARTITION BY crypto_id)
