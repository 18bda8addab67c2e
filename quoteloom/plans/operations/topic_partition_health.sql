WITH records AS (
    SELECT partition_id, msg_offset,
           msg_offset - lag(msg_offset) OVER in_order - 1 AS skipped,
           msg_ts < max(msg_ts) OVER in_order AS is_behind,
           row_number() OVER (PARTITION BY partition_id, msg_ts, msg_key, msg_value) > 1 AS is_resend
    FROM topic_messages
    WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset)
)
SELECT partition_id, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (skipped > 0) AS gaps, coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (is_behind) AS out_of_order, count(*) FILTER (is_resend) AS resends
FROM records
GROUP BY partition_id
