-- uses: measured_prices
WITH frames AS (
    SELECT *, median(total_volume) OVER earlier AS usual_volume, count(total_volume) OVER earlier AS volumes
    FROM measured_prices
    WINDOW earlier AS (PARTITION BY crypto_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT crypto_id, date, total_volume, usual_volume, total_volume / usual_volume AS volume_ratio, daily_return
FROM frames
WHERE volumes >= 20 AND usual_volume > 0 AND total_volume > 3 * usual_volume
