SELECT DISTINCT id, symbol, name, current_price, market_cap, total_volume
FROM {{message_quotes}}
WHERE id IS NOT NULL
