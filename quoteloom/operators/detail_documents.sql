-- Messages with a detail key whose payload is one object with a string id; `age` 1 is an id's newest.
SELECT partition_id, msg_offset, msg_ts, document, document ->> 'id' AS id,
       row_number() OVER (PARTITION BY id ORDER BY msg_ts DESC, partition_id DESC, msg_offset DESC) AS age
FROM {{message_payloads}}
WHERE ends_with(key_text, '_data') AND key_text <> 'market_data' AND json_type(document, '$.id') = 'VARCHAR'
