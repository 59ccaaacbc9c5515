-- uses: prices
WITH falls AS (
    SELECT *, max(price_usd) OVER (PARTITION BY crypto_id ORDER BY date) AS peak,
        (price_usd / peak - 1) * 100 AS drawdown
    FROM prices
    WHERE price_usd > 0
),
troughs AS (SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY crypto_id ORDER BY drawdown, date) = 1)
SELECT
    crypto_id, troughs.drawdown AS max_drawdown_pct,
    min(falls.date) FILTER (troughs.drawdown < 0 AND falls.peak = troughs.peak) AS peak_date,
    if(troughs.drawdown < 0, troughs.date, NULL) AS trough_date,
    min(falls.date) FILTER (troughs.drawdown < 0 AND falls.date > troughs.date AND falls.drawdown = 0) AS recovery_date,
    last(falls.drawdown ORDER BY falls.date) AS current_drawdown_pct
FROM troughs JOIN falls USING (crypto_id)
GROUP BY ALL
