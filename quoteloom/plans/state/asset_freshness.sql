SELECT *, age_seconds > 120 AS stale
FROM (
    SELECT id, max(quoted_at) AS last_quoted_at, max(processed_at) AS last_processed_at,
           (epoch_us(max(max(quoted_at)) OVER ()) - epoch_us(max(quoted_at))) // 1000000 AS age_seconds
    FROM quote_history
    GROUP BY id
)
