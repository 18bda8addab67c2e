SELECT partition_id, msg_offset, wrapped,
       regexp_replace(regexp_replace(raw_text, '^b''', ''), '''$', '') AS stripped, payload
FROM {{message_payloads}}
