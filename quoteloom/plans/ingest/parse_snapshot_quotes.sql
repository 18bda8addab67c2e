-- Leaves out processed_at, a clock time.
SELECT partition_id, msg_offset, pos, msg_ts, id, symbol, name, current_price, market_cap, total_volume
FROM {{message_quotes}}
WHERE key_text = 'market_data'
