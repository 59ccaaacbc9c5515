-- uses: numbered_prices
WITH RECURSIVE smoothed AS (
    SELECT crypto_id, max(date) AS date, 15::BIGINT AS number, avg(greatest(move, 0)) AS gain,
        avg(greatest(-move, 0)) AS loss
    FROM numbered_prices
    WHERE number BETWEEN 2 AND 15
    GROUP BY crypto_id
    HAVING count(*) = 14
    UNION ALL
    SELECT day.crypto_id, day.date, day.number, (13 * gain + greatest(move, 0)) / 14,
        (13 * loss + greatest(-move, 0)) / 14
    FROM smoothed JOIN numbered_prices AS day ON day.crypto_id = smoothed.crypto_id AND day.number = smoothed.number + 1
)
SELECT crypto_id, date, 100 * gain / nullif(gain + loss, 0) AS rsi
FROM smoothed
