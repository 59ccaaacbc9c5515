-- uses: prices
WITH stored_keys AS (
    SELECT crypto_id, date, NULL::INTEGER AS brought_by FROM prices
    UNION ALL
    SELECT crypto_id, date, min(batch_no)
    FROM quote_updates ANTI JOIN prices USING (crypto_id, date)
    WHERE price IS NOT NULL
    GROUP BY ALL
),
batches AS (SELECT batch_no, count(*) AS rows_received, count(*) - count(price) AS rows_rejected
    FROM quote_updates GROUP BY ALL)
SELECT
    batch_no, rows_received, rows_rejected,
    count(*) FILTER (brought_by = batch_no) AS keys_inserted, count(date) AS table_rows, max(date) AS max_date
FROM batches LEFT JOIN stored_keys ON brought_by IS NULL OR brought_by <= batch_no
GROUP BY ALL
