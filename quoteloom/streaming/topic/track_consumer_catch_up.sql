WITH starts AS (
    SELECT partition_id, arg_max(next_offset, commit_id) AS start
    FROM consumer_offsets
    WHERE group_name = 'etl_group'
    GROUP BY ALL
), positions AS (
    SELECT round_day, partition_id, start,
           greatest(start, max(msg_offset + 1) FILTER (msg_ts::DATE <= round_day)) AS next_offset
    FROM (SELECT DISTINCT msg_ts::DATE AS round_day FROM topic_messages),
         topic_messages LEFT JOIN starts USING (partition_id)
    GROUP BY round_day, partition_id, start
), steps AS (
    SELECT *, lag(next_offset, 1, start) OVER (PARTITION BY partition_id ORDER BY round_day) AS previous FROM positions
)
SELECT round_day, partition_id,
       count(*) FILTER (msg_offset < next_offset AND coalesce(msg_offset >= previous, true)) AS delivered,
       next_offset,
       count(*) FILTER (coalesce(msg_offset >= next_offset, true)) AS unread,
       min(msg_ts) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_unread_at
FROM steps JOIN topic_messages USING (partition_id)
GROUP BY round_day, partition_id, next_offset
