SELECT id, date_trunc('hour', quoted_at) AS hour_start,
       first(current_price ORDER BY quoted_at, quote_id) AS open_price,
       min(current_price) AS low_price, max(current_price) AS high_price,
       last(current_price ORDER BY quoted_at, quote_id) AS close_price, count(DISTINCT quote_id) AS quotes
FROM quote_batches
WHERE id IS NOT NULL AND isfinite(current_price) AND current_price > 0
GROUP BY ALL
