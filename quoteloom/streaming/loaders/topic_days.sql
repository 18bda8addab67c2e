-- The days that have messages, numbered as micro-batches from 0.
SELECT batch_day, (row_number() OVER (ORDER BY batch_day) - 1)::INT AS batch_no,
       lag(batch_day) OVER (ORDER BY batch_day) AS previous_day
FROM (SELECT DISTINCT msg_ts::DATE AS batch_day FROM topic_messages)
