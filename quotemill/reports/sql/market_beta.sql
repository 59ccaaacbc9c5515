-- uses: index_members
SELECT
    crypto_id, count(*) AS observations,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM (SELECT crypto_id, change AS y, market_change AS x FROM index_members)
GROUP BY crypto_id
HAVING observations >= 30
