-- Leaves out quote_id, batch_no, poll_id and processed_at, whose values are open.
SELECT partition_id, msg_offset, pos, msg_ts AS quoted_at, id, symbol, name, current_price, market_cap, total_volume
FROM {{message_quotes}}
WHERE key_text = 'market_data' AND id IS NOT NULL
