-- The correlation of every ordered pair of different series, by brute force.
-- uses: recent_changes
SELECT a.crypto_id, b.crypto_id AS peer_id, corr(a.change, b.change) AS correlation
FROM recent_changes AS a JOIN recent_changes AS b ON a.age = b.age AND a.crypto_id <> b.crypto_id
GROUP BY ALL
