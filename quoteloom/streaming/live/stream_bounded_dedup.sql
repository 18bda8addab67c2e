WITH timed AS (
    SELECT *, coalesce(quoted_at + INTERVAL 6 HOUR < max(quoted_at) OVER earlier_batches, false) AS is_late
    FROM (SELECT DISTINCT * FROM quote_batches WHERE id IS NOT NULL)
    WINDOW earlier_batches AS (ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT quote_id, batch_no, id, quoted_at,
       CASE WHEN is_late THEN 'late'
            WHEN row_number() OVER (PARTITION BY is_late, poll_id, id, quoted_at ORDER BY batch_no, quote_id) = 1
                THEN 'kept'
            ELSE 'resent' END AS verdict
FROM timed
