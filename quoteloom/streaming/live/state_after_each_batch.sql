-- For every batch, each id's newest quote in that or any earlier batch; `step` counts the batches.
SELECT b.batch_no, b.step, q.* EXCLUDE (batch_no)
FROM (SELECT DISTINCT batch_no, dense_rank() OVER (ORDER BY batch_no) AS step FROM quote_batches) b
JOIN quote_batches q ON q.batch_no <= b.batch_no AND q.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.batch_no, q.id ORDER BY quoted_at DESC, quote_id DESC) = 1
