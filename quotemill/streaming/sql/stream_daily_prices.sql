-- uses: prices
SELECT prices.*, max(seq) AS last_seq, count(*) AS quotes_seen
FROM prices JOIN raw_quotes USING (crypto_id, date)
WHERE price IS NOT NULL
GROUP BY ALL
