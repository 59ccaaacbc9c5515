-- uses: tracked_prices, aligned_returns
WITH members AS (SELECT DISTINCT run_id, crypto_id, symbol FROM tracked_prices),
cells AS (
    SELECT
        run_id, a.crypto_id AS id_a, b.crypto_id AS id_b, count(*) AS dates,
        if(
            min(a.aligned_return) < max(a.aligned_return) AND min(b.aligned_return) < max(b.aligned_return),
            corr(a.aligned_return, b.aligned_return),
            NULL
        ) AS correlation
    FROM aligned_returns AS a JOIN aligned_returns AS b USING (run_id, date)
    GROUP BY ALL
)
SELECT
    a.run_id, a.crypto_id AS crypto_id_a, b.crypto_id AS crypto_id_b, a.symbol AS symbol_a, b.symbol AS symbol_b,
    coalesce(dates, 0) AS observations, correlation
FROM members AS a
JOIN members AS b ON a.run_id = b.run_id
LEFT JOIN cells ON cells.run_id = a.run_id AND id_a = a.crypto_id AND id_b = b.crypto_id
