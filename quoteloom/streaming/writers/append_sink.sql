-- Leaves out processed_at, a clock time.
SELECT batch_no, quote_id, quoted_at, quoted_at::DATE AS quote_day,
       id, symbol, name, current_price, market_cap, total_volume
FROM quote_batches
WHERE id IS NOT NULL
