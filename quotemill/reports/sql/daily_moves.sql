-- Each named price against that of the calendar day before, with its movement label.
-- uses: named_prices
SELECT
    new.*, old.price_usd AS old_price, old.market_cap AS old_cap,
    (new.price_usd - old_price) / nullif(old_price, 0) * 100 AS change,
    CASE
        WHEN change > 10 THEN '🚀 Strong Up'
        WHEN change > 5 THEN '📈 Up'
        WHEN change > -5 THEN '➡️ Stable'
        WHEN change > -10 THEN '📉 Down'
        ELSE '💥 Strong Down'
    END AS movement_indicator
FROM named_prices AS new JOIN named_prices AS old ON old.crypto_id = new.crypto_id AND old.date = new.date - 1
