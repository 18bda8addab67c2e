SELECT partition_id, msg_offset,
       CASE WHEN key_text = 'market_data' THEN 'snapshot'
            WHEN ends_with(key_text, '_data') AND length(key_text) > 5 THEN 'detail'
            ELSE 'unrouted' END AS route,
       if(route = 'detail', key_text[:-6], NULL) AS key_asset,
       if(route = 'unrouted', NULL,
          coalesce(len([1 FOR element IN elements IF (element ->> 'id') IS NOT NULL]), 0))::INT AS records
FROM {{message_payloads}}
