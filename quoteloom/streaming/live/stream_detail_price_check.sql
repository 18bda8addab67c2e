SELECT d.partition_id, d.msg_offset, d.msg_ts, d.id,
       try_cast((document -> '$.market_data.current_price.usd')::VARCHAR AS DOUBLE) AS detail_price,
       q.msg_ts AS snapshot_ts, q.current_price AS snapshot_price, detail_price / snapshot_price AS price_ratio
FROM {{detail_documents}} d
LEFT JOIN (
    SELECT * FROM {{message_quotes}} WHERE key_text = 'market_data' AND isfinite(current_price) AND current_price > 0
) q ON q.id = d.id AND q.msg_ts BETWEEN d.msg_ts - INTERVAL 60 SECOND AND d.msg_ts
QUALIFY row_number() OVER (PARTITION BY d.partition_id, d.msg_offset
                           ORDER BY q.msg_ts DESC, q.partition_id DESC, q.msg_offset DESC, q.pos DESC) = 1
