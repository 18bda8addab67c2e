SELECT id, symbol, name, current_price, market_cap, total_volume, quote_id, quoted_at
FROM quote_history
QUALIFY row_number() OVER (PARTITION BY id ORDER BY quoted_at, quote_id) = 1
