-- uses: named_prices
WITH ranked AS (
    SELECT
        crypto_id, date,
        rank() OVER (PARTITION BY date ORDER BY market_cap DESC)::INTEGER AS market_cap_rank,
        market_cap / nullif(sum(market_cap) OVER (PARTITION BY date), 0) * 100 AS dominance_pct
    FROM named_prices
    WHERE market_cap IS NOT NULL
)
SELECT today.*, before.market_cap_rank - today.market_cap_rank AS rank_change
FROM ranked AS today LEFT JOIN ranked AS before ON before.crypto_id = today.crypto_id AND before.date = today.date - 1
