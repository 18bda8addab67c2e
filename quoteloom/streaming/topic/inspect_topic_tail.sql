WITH retained AS (
    SELECT partition_id, max(msg_offset) AS last_retained
    FROM topic_messages
    WHERE msg_ts::DATE = (SELECT min(msg_ts)::DATE FROM topic_messages)
    GROUP BY partition_id
)
SELECT * EXCLUDE (raw_text, last_retained)
FROM {{fan_out_raw_and_parsed}}
LEFT JOIN retained USING (partition_id)
WHERE last_retained IS NULL OR msg_offset > last_retained
