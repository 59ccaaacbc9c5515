-- uses: measured_prices
WITH classed AS (
    SELECT
        crypto_id, date_trunc('month', date) AS start, avg(volatility_30d) AS mean,
        CASE
            WHEN mean > 5 THEN 'Très volatile'
            WHEN mean > 3 THEN 'Volatile'
            WHEN mean > 1.5 THEN 'Modérément volatile'
            ELSE 'Peu volatile'
        END AS class
    FROM measured_prices
    WHERE volatility_30d IS NOT NULL
    GROUP BY crypto_id, start
),
moves AS (
    SELECT strftime(new.start, '%Y-%m') AS month, old.class AS from_class, new.class AS to_class,
        count(*) AS asset_count
    FROM classed AS new JOIN classed AS old
        ON old.crypto_id = new.crypto_id AND old.start + INTERVAL 1 MONTH = new.start
    GROUP BY ALL
)
SELECT *, asset_count / sum(asset_count) OVER (PARTITION BY month, from_class) * 100 AS share_pct
FROM moves
