-- Leaves out finished_at, a clock time.
WITH counts AS (
    SELECT msg_ts::DATE AS batch_day, count(*) AS messages, count(*) - count(elements) AS rejected_messages,
           coalesce(sum(len(elements)), 0)::BIGINT AS quotes,
           coalesce(sum(len([1 FOR element IN elements IF (element ->> 'id') IS NULL])), 0)::BIGINT AS dropped_quotes
    FROM {{message_payloads}}
    GROUP BY ALL
), attempts AS (
    SELECT *, unnest(if(batch_no = 1, [1, 2], [1])) AS attempt FROM counts JOIN {{topic_days}} USING (batch_day)
)
SELECT batch_no, attempt, batch_day, messages, rejected_messages, quotes, dropped_quotes,
       if(batch_no = 1 AND attempt = 1, 'failed', 'written') AS outcome,
       if(outcome = 'failed', 0, quotes - dropped_quotes) AS rows_written
FROM attempts
