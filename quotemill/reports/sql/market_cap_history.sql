-- uses: date_totals, daily_moves
SELECT
    today.date, today.assets AS asset_count,
    today.cap AS total_market_cap_billions, today.volume AS total_volume_billions,
    (today.cap - before.cap) / nullif(before.cap, 0) * 100 AS cap_change_pct,
    (SELECT count(*) FROM daily_moves WHERE date = today.date AND price_usd > old_price) AS advancers,
    (SELECT count(*) FROM daily_moves WHERE date = today.date AND price_usd < old_price) AS decliners
FROM date_totals AS today LEFT JOIN date_totals AS before ON before.date = today.date - 1
