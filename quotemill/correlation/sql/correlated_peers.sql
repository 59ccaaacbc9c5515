-- uses: market_correlations
SELECT
    crypto_id,
    row_number() OVER (PARTITION BY crypto_id ORDER BY round(correlation, 9) DESC, peer_id)::INTEGER AS peer_rank,
    peer_id,
    correlation
FROM market_correlations
QUALIFY peer_rank <= 5
