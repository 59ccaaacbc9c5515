-- uses: prices
WITH frames AS (
    SELECT
        crypto_id, date, price_usd, stddev_pop(price_usd) OVER last_20 AS deviation,
        if(min(price_usd) OVER last_20 = max(price_usd) OVER last_20, price_usd, avg(price_usd) OVER last_20) AS mean
    FROM prices
    WINDOW last_20 AS (PARTITION BY crypto_id ORDER BY date ROWS 19 PRECEDING)
    QUALIFY count(*) OVER last_20 = 20
)
SELECT
    crypto_id, date, price_usd,
    mean AS middle_band, mean + 2 * deviation AS upper_band, mean - 2 * deviation AS lower_band,
    CASE WHEN price_usd > upper_band THEN 'above' WHEN price_usd < lower_band THEN 'below' ELSE 'inside' END
        AS band_position
FROM frames
