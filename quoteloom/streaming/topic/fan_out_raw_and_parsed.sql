SELECT m.partition_id, m.msg_offset, m.raw_text, q.id, q.symbol, q.name, q.current_price, q.market_cap, q.total_volume
FROM {{message_payloads}} m
LEFT JOIN {{message_quotes}} q
    ON q.partition_id = m.partition_id AND q.msg_offset = m.msg_offset
    AND NOT m.wrapped AND json_type(m.document) = 'OBJECT'
