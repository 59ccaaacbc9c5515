-- Each latest price against every earlier price of its asset.
-- uses: named_prices
SELECT
    crypto_id, new.symbol, new.name, new.market_cap, old.age AS days,
    old.price_usd AS old_price, new.price_usd AS new_price,
    (new_price - old_price) / nullif(old_price, 0) * 100 AS change
FROM named_prices AS new JOIN named_prices AS old USING (crypto_id)
WHERE new.age = 0
