-- uses: recent_changes, market_correlations
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM market_correlations WHERE correlation >= 0.9),
reach AS (
    SELECT DISTINCT crypto_id, crypto_id AS reached FROM recent_changes
    UNION
    SELECT reach.crypto_id, peer_id FROM reach JOIN links ON links.crypto_id = reached
)
SELECT
    crypto_id, min(reached) AS cluster_id, count(*) AS cluster_size,
    (SELECT count(*) FROM links WHERE links.crypto_id = reach.crypto_id) AS link_count
FROM reach
GROUP BY crypto_id
