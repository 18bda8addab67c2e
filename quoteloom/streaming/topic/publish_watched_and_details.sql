SELECT DISTINCT response_id, 'etl_topic' AS topic,
       if(endpoint = 'markets', 'market_data', requested_ids[1] || '_data') AS msg_key,
       fetched_at AS msg_ts, body AS payload
FROM api_responses
WHERE endpoint IN ('markets', 'detail') AND requested_ids[1] IS NOT NULL AND json_valid(body)
