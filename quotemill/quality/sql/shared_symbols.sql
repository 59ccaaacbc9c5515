-- uses: assets, named_prices
WITH clashes AS (SELECT symbol, date FROM named_prices GROUP BY ALL HAVING count(*) > 1),
shared AS (
    SELECT
        symbol, count(*) AS asset_count, count(DISTINCT name) AS name_count,
        string_agg(crypto_id, ', ' ORDER BY crypto_id) AS crypto_ids
    FROM assets
    GROUP BY symbol
    HAVING asset_count > 1
)
SELECT *, (SELECT count(*) FROM clashes WHERE symbol = shared.symbol) AS clashing_dates
FROM shared
