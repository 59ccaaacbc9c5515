-- uses: named_prices, latest_shares, price_changes
SELECT
    crypto_id, symbol, name, price_usd AS current_price,
    (SELECT change FROM price_changes WHERE crypto_id = asset.crypto_id AND days = 1) AS performance_1d_pct,
    (SELECT change FROM price_changes WHERE crypto_id = asset.crypto_id AND days = 7) AS performance_7d_pct,
    (SELECT change FROM price_changes WHERE crypto_id = asset.crypto_id AND days = 30) AS performance_30d_pct,
    (SELECT change FROM price_changes WHERE crypto_id = asset.crypto_id AND days = 90) AS performance_90d_pct,
    share AS dominance_pct,
    (SELECT avg(total_volume) FROM named_prices WHERE crypto_id = asset.crypto_id AND age <= 30) AS avg_volume_30d,
    (SELECT avg(volatility_30d) FROM named_prices WHERE crypto_id = asset.crypto_id AND age <= 90) AS avg_volatility_30d
FROM latest_shares AS asset
