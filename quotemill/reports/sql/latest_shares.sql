-- The named prices of the latest date, with their share of its total cap.
-- uses: named_prices
SELECT *, market_cap / nullif(sum(market_cap) OVER (), 0) * 100 AS share
FROM named_prices
WHERE age = 0
