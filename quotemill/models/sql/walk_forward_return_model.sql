-- uses: measured_prices
WITH limited AS (
    SELECT crypto_id, date, if(daily_return IS NULL, NULL, greatest(-20, least(20, daily_return))) AS y
    FROM measured_prices
),
examples AS (
    SELECT strftime(date, '%Y-%m') AS month, y, lag(y) OVER history AS x1, lag(y, 2) OVER history AS x2
    FROM limited
    WINDOW history AS (PARTITION BY crypto_id ORDER BY date)
    QUALIFY y + x1 + x2 IS NOT NULL
),
fits AS (
    SELECT
        months.month, count(*) AS train_rows,
        var_pop(x1) * var_pop(x2) - covar_pop(x1, x2) ** 2 AS determinant,
        (var_pop(x2) * covar_pop(x1, y) - covar_pop(x1, x2) * covar_pop(x2, y)) / determinant AS weight_lag1,
        (var_pop(x1) * covar_pop(x2, y) - covar_pop(x1, x2) * covar_pop(x1, y)) / determinant AS weight_lag2,
        avg(y) - weight_lag1 * avg(x1) - weight_lag2 * avg(x2) AS intercept
    FROM (SELECT DISTINCT month FROM examples) AS months JOIN examples ON examples.month < months.month
    GROUP BY months.month
    HAVING train_rows >= 100 AND determinant > 1e-12 * var_pop(x1) * var_pop(x2)
)
SELECT
    month, train_rows, count(*) AS test_rows, intercept, weight_lag1, weight_lag2,
    sqrt(avg((y - intercept - weight_lag1 * x1 - weight_lag2 * x2) ** 2)) AS rmse, sqrt(avg(y * y)) AS baseline_rmse
FROM fits JOIN examples USING (month)
GROUP BY ALL
