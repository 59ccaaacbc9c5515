-- uses: assets, prices, daily_price_upsert
WITH staged AS (
    SELECT 'loaded' AS stage, crypto_id, date, price_usd FROM prices
    UNION ALL SELECT 'updated', crypto_id, date, price_usd FROM daily_price_upsert
),
changes AS (
    SELECT *, (price_usd / nullif(lag(price_usd) OVER history, 0) - 1) * 100 AS change
    FROM staged LEFT JOIN assets USING (crypto_id)
    WINDOW history AS (PARTITION BY stage, crypto_id ORDER BY date)
),
measured AS (
    SELECT *, if(count(change) OVER last_30 = 30, stddev_samp(change) OVER last_30, NULL) AS volatility
    FROM changes
    WINDOW last_30 AS (PARTITION BY stage, crypto_id ORDER BY date ROWS 29 PRECEDING)
),
contents (stage, object_name, period, figure) AS (
    SELECT unnest(['loaded', 'updated']), 'cryptocurrencies', NULL::VARCHAR, NULL::DOUBLE FROM assets
    UNION ALL SELECT stage, 'price_history', date::VARCHAR, price_usd FROM measured
    UNION ALL SELECT stage, 'metrics', date::VARCHAR, volatility FROM measured WHERE change IS NOT NULL
    UNION ALL SELECT stage, 'vw_price_analysis', date::VARCHAR, volatility FROM measured WHERE symbol IS NOT NULL
    UNION ALL
    SELECT stage, 'vw_monthly_performance', strftime(date, '%Y-%m') AS month, avg(price_usd)
    FROM measured WHERE symbol IS NOT NULL GROUP BY stage, symbol, name, month
),
objects AS (
    SELECT unnest(['loaded', 'updated']) AS stage, object_name, kind, list_sort(split(names, ' ')) AS column_names
    FROM (VALUES
        ('cryptocurrencies', 'table', 'crypto_id symbol name created_at'),
        ('price_history', 'table', 'crypto_id date price_usd market_cap total_volume created_at'),
        ('metrics', 'table',
            'crypto_id date daily_return volatility_7d volatility_30d volume_change_24h market_cap_rank created_at'),
        ('vw_price_analysis', 'view',
            'symbol name date price_usd market_cap total_volume daily_return volatility_30d market_cap_rank'),
        ('vw_monthly_performance', 'view',
            'symbol name month min_price max_price avg_price monthly_range_pct total_volume_month')
    ) AS listed (object_name, kind, names)
)
SELECT
    stage, object_name, kind, column_names,
    count(contents.stage) AS row_count, max(period) AS latest_period, sum(figure) AS value_sum
FROM objects LEFT JOIN contents USING (stage, object_name)
GROUP BY ALL
