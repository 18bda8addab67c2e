SELECT DISTINCT quote_id, quoted_at, id, symbol, name, current_price, market_cap, total_volume
FROM quote_history
WHERE id IN (SELECT id FROM {{watchlist_entries}})
