-- uses: prices, stream_response_ingest
WITH calendar AS (
    SELECT crypto_id, unnest(generate_series(min(date), (SELECT max(date) FROM prices), INTERVAL 1 DAY))::DATE AS date
    FROM prices
    GROUP BY crypto_id
)
SELECT
    crypto_id, date, if(response_id IS NULL, 'still_missing', 'filled') AS status,
    price_usd, market_cap, total_volume, response_id
FROM calendar ANTI JOIN prices USING (crypto_id, date) LEFT JOIN stream_response_ingest USING (crypto_id, date)
