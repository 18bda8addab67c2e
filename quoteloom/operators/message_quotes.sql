-- Every element of every well-formed payload, with its six quote fields.
SELECT partition_id, msg_offset, msg_ts, key_text, pos, element,
       element ->> 'id' AS id, element ->> 'symbol' AS symbol, element ->> 'name' AS name,
       try_cast((element -> 'current_price')::VARCHAR AS DOUBLE) AS current_price,
       try_cast((element -> 'market_cap')::VARCHAR AS DOUBLE) AS market_cap,
       try_cast((element -> 'total_volume')::VARCHAR AS DOUBLE) AS total_volume
FROM (
    SELECT partition_id, msg_offset, msg_ts, key_text,
           unnest(elements) AS element, unnest(range(len(elements)))::INT AS pos
    FROM {{message_payloads}}
)
