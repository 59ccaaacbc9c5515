WITH shown AS (
    SELECT *, [price, market_cap, volume] AS figures
    FROM raw_quotes
    WHERE price IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY crypto_id, date ORDER BY fetched_at)
),
starts AS (
    SELECT * FROM shown
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY crypto_id, date ORDER BY fetched_at)
)
SELECT
    crypto_id, date, (row_number() OVER versions)::INTEGER AS version,
    price AS price_usd, market_cap, volume AS total_volume,
    fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY crypto_id, date ORDER BY fetched_at)
