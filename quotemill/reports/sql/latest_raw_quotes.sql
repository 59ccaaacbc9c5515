SELECT seq, crypto_id, date, price, market_cap, volume
FROM raw_quotes
QUALIFY row_number() OVER (ORDER BY seq DESC) <= 10
