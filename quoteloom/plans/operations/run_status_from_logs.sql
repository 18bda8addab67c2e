WITH classified AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(line, 'batch \d{1,9} started') THEN 'started'
                WHEN regexp_full_match(line, 'batch \d{1,9} written rows=\d{1,9}') THEN 'written'
                WHEN regexp_matches(line, '^batch \d{1,9} failed: ') THEN 'failed' END AS kind,
           if(kind IS NOT NULL, try_cast(split_part(line, ' ', 2) AS INT), NULL) AS batch
    FROM job_logs
), lines AS (
    SELECT *, max(line_no) FILTER (kind = 'written') OVER (PARTITION BY run_id, batch) AS last_written FROM classified
)
SELECT run_id, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
       count(DISTINCT batch) AS batches, count(DISTINCT batch) FILTER (kind = 'written') AS written_batches,
       count(DISTINCT batch) FILTER (kind = 'failed' AND last_written IS NULL) AS lost_batches,
       count(*) FILTER (kind = 'failed') AS failures,
       coalesce(sum(try_cast(split_part(line, '=', 2) AS INT)) FILTER (line_no = last_written), 0)::BIGINT
           AS rows_written,
       last(line[strpos(line, ': ') + 2:] ORDER BY line_no) FILTER (kind = 'failed') AS last_error,
       count(*) FILTER (line = 'run stopped') > 0 AS stopped
FROM lines
GROUP BY run_id
