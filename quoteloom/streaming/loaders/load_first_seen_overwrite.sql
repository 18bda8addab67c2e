-- Leaves out processed_at, a clock time.
SELECT id, symbol, name, current_price, market_cap, total_volume, msg_ts::DATE AS batch_day
FROM {{message_quotes}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_ts, partition_id, msg_offset, pos) = 1
    AND batch_day = (SELECT max(msg_ts)::DATE FROM topic_messages)
