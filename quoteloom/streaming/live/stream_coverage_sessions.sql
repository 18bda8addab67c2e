WITH marked AS (
    SELECT *, epoch_us(quoted_at) - lag(epoch_us(quoted_at)) OVER (PARTITION BY id ORDER BY quoted_at) AS gap
    FROM (SELECT DISTINCT quote_id, id, quoted_at FROM quote_batches WHERE id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY id ORDER BY quoted_at) AS session_no FROM marked
)
SELECT id, min(quoted_at) AS first_quoted_at, max(quoted_at) AS last_quoted_at, count(*) AS quotes
FROM numbered
GROUP BY id, session_no
