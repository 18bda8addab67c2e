SELECT DISTINCT response_id, 'etl_topic' AS topic, 'market_data' AS msg_key, fetched_at AS msg_ts, body AS payload,
       if(json_type(body) = 'ARRAY', json_array_length(body), NULL)::INT AS elements
FROM api_responses
WHERE endpoint = 'markets' AND status = 200 AND json_valid(body)
