SELECT msg_ts::DATE AS msg_day, partition_id, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) - count(msg_value) AS null_values,
       sum(coalesce(octet_length(msg_key), 0))::BIGINT AS key_bytes,
       sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes
FROM topic_messages
GROUP BY ALL
