SELECT partition_id, msg_offset, msg_ts, octet_length(msg_value) AS value_bytes,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN raw_text IS NULL THEN 'bad_encoding'
            WHEN NOT json_valid(payload) THEN 'not_json'
            WHEN elements IS NULL THEN 'wrong_shape'
            WHEN len(elements) = 0 THEN 'empty_snapshot'
            ELSE 'no_id' END AS reason
FROM {{message_payloads}}
ANTI JOIN (SELECT * FROM {{message_quotes}} WHERE id IS NOT NULL) USING (partition_id, msg_offset)
