-- uses: load_landing_folders
WITH kept AS (
    SELECT *, max(date) OVER (PARTITION BY folder_id) - date AS age
    FROM read_price_csv
    WHERE folder_id IN (SELECT folder_id FROM load_landing_folders WHERE status = 'loaded')
    QUALIFY line_id = max(line_id) OVER (PARTITION BY folder_id, crypto_id, date)
),
changes AS (
    SELECT
        kept.*, symbol,
        (price / nullif(lag(price) OVER (PARTITION BY kept.folder_id, crypto_id ORDER BY date), 0) - 1) * 100 AS change
    FROM kept JOIN read_asset_csv AS named ON named.folder_id = kept.folder_id AND id = crypto_id
),
volatilities AS (
    SELECT folder_id, symbol, stddev_samp(change) OVER last_30 AS volatility
    FROM changes
    WINDOW last_30 AS (PARTITION BY folder_id, crypto_id ORDER BY date ROWS 29 PRECEDING)
    QUALIFY count(change) OVER last_30 = 30
),
figures (folder_id, report, symbol, crypto_id, figure) AS (
    SELECT folder_id, 'performers_summary', new.symbol, crypto_id, (new.price - old.price) / nullif(old.price, 0) * 100
    FROM changes AS new JOIN changes AS old USING (folder_id, crypto_id)
    WHERE new.age = 0 AND old.age = 30
    UNION ALL
    SELECT folder_id, 'volatility_summary', symbol, NULL, avg(volatility) FROM volatilities GROUP BY folder_id, symbol
    UNION ALL
    SELECT
        folder_id, 'dominance_summary', symbol, crypto_id,
        market_cap / nullif(sum(market_cap) OVER (PARTITION BY folder_id), 0) * 100
    FROM changes
    WHERE age = 0
)
SELECT folder_id, report, (row_number() OVER ranking)::INTEGER AS place, symbol, round(figure, 2) AS value
FROM figures
WINDOW ranking AS (PARTITION BY folder_id, report ORDER BY round(figure, 2) DESC NULLS LAST, symbol, crypto_id)
QUALIFY place <= 5
