SELECT partition_id, msg_offset, pos, id, current_price, element ->> 'image' AS image,
       try_cast((element -> 'circulating_supply')::VARCHAR AS DOUBLE) AS circulating_supply,
       try_cast((element -> 'max_supply')::VARCHAR AS DOUBLE) AS max_supply,
       element ->> '$.platform.chain' AS platform_chain,
       if(json_type(element, 'venue_count') LIKE '%BIGINT', try_cast(element ->> 'venue_count' AS INT), NULL)
           AS venue_count,
       if(regexp_full_match(element ->> 'last_updated', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z'),
          try_strptime(element ->> 'last_updated', '%Y-%m-%dT%H:%M:%S.%gZ')::TIMESTAMPTZ, NULL) AS last_updated
FROM {{message_quotes}}
WHERE key_text = 'market_data' AND id IS NOT NULL
