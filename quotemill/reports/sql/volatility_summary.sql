-- uses: symbol_volatilities
SELECT
    symbol, round(mean, 2) AS volatilite_moy,
    CASE WHEN mean > 5 THEN 'Très volatile' WHEN mean > 3 THEN 'Volatile' ELSE 'Modéré' END AS categorie_risque
FROM symbol_volatilities
ORDER BY volatilite_moy DESC, symbol
LIMIT 5
