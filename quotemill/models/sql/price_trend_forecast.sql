-- uses: measured_prices
WITH fits AS (
    SELECT
        crypto_id, count(*) AS observations, max(date + age::INTEGER) AS latest,
        min(price_usd) AS low, low = max(price_usd) AS is_flat,
        regr_intercept(ln(price_usd), -age) AS a, regr_slope(ln(price_usd), -age) AS b,
        regr_r2(ln(price_usd), -age) AS r2
    FROM measured_prices
    WHERE age <= 90 AND price_usd > 0
    GROUP BY crypto_id
    HAVING observations >= 30
)
SELECT
    crypto_id, observations, if(is_flat, 0, (exp(b) - 1) * 100) AS daily_growth_pct, if(is_flat, NULL, r2) AS r_squared,
    latest + 7 AS forecast_date, if(is_flat, low, exp(a + 7 * b)) AS forecast_price
FROM fits
