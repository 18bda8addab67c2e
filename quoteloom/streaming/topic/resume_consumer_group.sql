SELECT partition_id, msg_offset, msg_ts, raw_text
FROM {{message_payloads}}
LEFT JOIN (SELECT * FROM {{committed_positions}} WHERE group_name = 'etl_group') USING (partition_id)
WHERE next_offset IS NULL OR msg_offset >= next_offset
