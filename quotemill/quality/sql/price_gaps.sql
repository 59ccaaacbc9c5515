-- uses: prices
WITH calendar AS (
    SELECT crypto_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM prices
    GROUP BY crypto_id
),
missing AS (
    SELECT *, date - (row_number() OVER (PARTITION BY crypto_id ORDER BY date))::INTEGER AS island
    FROM calendar ANTI JOIN prices USING (crypto_id, date)
)
SELECT
    crypto_id, min(date) AS first_missing, max(date) AS last_missing, count(*)::INTEGER AS missing_days,
    ((SELECT max(date) FROM prices) - first_missing)::INTEGER AS days_to_request
FROM missing
GROUP BY crypto_id, island
