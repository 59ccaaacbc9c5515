-- uses: numbered_prices
WITH RECURSIVE smoothed AS (
    SELECT crypto_id, date, number, price_usd AS fast, price_usd AS slow, 0::DOUBLE AS signal
    FROM numbered_prices
    WHERE number = 1
    UNION ALL
    SELECT
        day.crypto_id, day.date, day.number,
        fast + 2 / 13 * (price_usd - fast) AS next_fast,
        slow + 2 / 27 * (price_usd - slow) AS next_slow,
        signal + 2 / 10 * (next_fast - next_slow - signal)
    FROM smoothed JOIN numbered_prices AS day ON day.crypto_id = smoothed.crypto_id AND day.number = smoothed.number + 1
)
SELECT
    crypto_id, date, fast AS ema_12, slow AS ema_26,
    if(abs(fast - slow) < 1e-8 * abs(slow), 0, fast - slow) AS macd,
    if(abs(signal) < 1e-8 * abs(slow), 0, signal) AS signal_line
FROM smoothed
