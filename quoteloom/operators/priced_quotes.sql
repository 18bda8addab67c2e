-- The distinct stored quotes with a finite price above zero.
SELECT DISTINCT quote_id, id, quoted_at, current_price
FROM quote_history
WHERE isfinite(current_price) AND current_price > 0
