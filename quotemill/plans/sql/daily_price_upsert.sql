-- uses: prices
WITH winners AS (
    SELECT crypto_id, date, price AS price_usd, market_cap, volume AS total_volume
    FROM quote_updates
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crypto_id, date ORDER BY update_seq DESC) = 1
)
SELECT *, 'unchanged' AS action FROM prices ANTI JOIN winners USING (crypto_id, date)
UNION ALL SELECT *, 'unchanged' FROM (FROM winners INTERSECT FROM prices)
UNION ALL SELECT *, 'updated' FROM (FROM winners EXCEPT FROM prices) SEMI JOIN prices USING (crypto_id, date)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN prices USING (crypto_id, date)
