WITH quotes AS (
    SELECT quote_id, quoted_at, id, false AS added FROM quote_history
    UNION
    SELECT quote_id, quoted_at, id, true FROM quote_batches ANTI JOIN quote_history USING (quote_id)
    WHERE id IS NOT NULL
)
SELECT quoted_at::DATE AS quote_day, count(*) FILTER (NOT added) AS stored_rows, count(*) FILTER (added) AS added_rows,
       count(*) AS total_rows, count(DISTINCT id) AS assets
FROM quotes
GROUP BY ALL
