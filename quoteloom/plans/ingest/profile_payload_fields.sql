WITH objects AS (
    SELECT msg_ts::DATE AS msg_day, element, count(*) OVER (PARTITION BY msg_ts::DATE) AS day_objects
    FROM {{message_quotes}}
    WHERE key_text = 'market_data' AND json_type(element) = 'OBJECT'
), fields AS (
    SELECT msg_day, day_objects, unnest(json_keys(element)) AS field_name, unnest(json_type(element, '$.*')) AS kind
    FROM objects
)
SELECT msg_day, field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(*) AS objects, day_objects,
       field_name IN ('id', 'symbol', 'name', 'current_price', 'market_cap', 'total_volume') AS declared
FROM fields
GROUP BY ALL
