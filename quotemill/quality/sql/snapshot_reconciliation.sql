-- uses: assets, prices
SELECT
    assets.crypto_id, described_price AS snapshot_price, date AS history_date, price_usd AS history_price,
    (snapshot_price - history_price) / nullif(history_price, 0) * 100 AS difference_pct,
    CASE
        WHEN history_date IS NULL THEN 'no_history'
        WHEN difference_pct IS NULL THEN 'not_comparable'
        WHEN abs(difference_pct) > 10 THEN 'mismatch'
        ELSE 'match'
    END AS status
FROM assets ASOF LEFT JOIN prices
    ON assets.crypto_id = prices.crypto_id AND make_timestamp(epoch_us(described_at))::DATE >= date
