-- uses: named_prices
SELECT
    symbol, date, price_usd,
    price_usd / nullif(first(price_usd) OVER (PARTITION BY symbol ORDER BY date, crypto_id), 0) * 100
        AS price_normalized
FROM named_prices
