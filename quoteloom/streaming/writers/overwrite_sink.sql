SELECT batch_no, quote_id, quoted_at, id, symbol, name, current_price, market_cap, total_volume
FROM quote_batches
WHERE batch_no = (SELECT max(batch_no) FROM quote_batches)
