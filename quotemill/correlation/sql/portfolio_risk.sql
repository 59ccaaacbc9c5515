-- uses: aligned_returns
WITH days AS (
    SELECT
        run_id, crypto_id, aligned_return * 100 AS own,
        avg(aligned_return * 100) OVER day AS pooled, count(*) OVER day AS series
    FROM aligned_returns
    WINDOW day AS (PARTITION BY run_id, date)
)
SELECT
    run_id, crypto_id, count(*) AS observations, stddev_samp(own) AS asset_volatility,
    avg(pooled) AS portfolio_return, stddev_samp(pooled) AS portfolio_volatility,
    if(min(pooled) < max(pooled), 100 * covar_samp(own, pooled) / (max(series) * var_samp(pooled)), NULL)
        AS risk_share_pct
FROM days
GROUP BY run_id, crypto_id
HAVING observations >= 2
