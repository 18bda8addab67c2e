WITH grid AS (
    SELECT group_name, unnest((SELECT list(DISTINCT partition_id) FROM topic_messages)) AS partition_id
    FROM (SELECT DISTINCT group_name FROM consumer_offsets)
)
SELECT group_name, partition_id, next_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS unread,
       min(msg_ts) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_unread_at
FROM grid
LEFT JOIN {{committed_positions}} USING (group_name, partition_id)
JOIN topic_messages USING (partition_id)
GROUP BY ALL
