-- Leaves out the numbers of files.
SELECT *, quoted_at::DATE AS quote_day FROM quote_history
