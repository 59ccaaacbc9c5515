-- uses: tracked_prices
SELECT run_id, symbol, count(DISTINCT date) AS clashing_dates, min(date) AS first_clash
FROM tracked_prices AS one JOIN tracked_prices AS other USING (run_id, symbol, date)
WHERE one.crypto_id < other.crypto_id
GROUP BY ALL
