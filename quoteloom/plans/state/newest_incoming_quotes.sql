-- Each id's newest quote among all batches.
SELECT id, symbol, name, current_price, market_cap, total_volume, quote_id, quoted_at
FROM quote_batches
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY quoted_at DESC, quote_id DESC) = 1
