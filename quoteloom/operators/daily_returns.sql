-- Each asset's daily closes, with the log return since the calendar day before.
WITH closes AS (
    SELECT id, quoted_at::DATE AS report_day, last(current_price ORDER BY quoted_at, quote_id) AS close_price
    FROM {{priced_quotes}}
    GROUP BY ALL
)
SELECT today.*, ln(today.close_price / yesterday.close_price) AS log_return
FROM closes today
LEFT JOIN closes yesterday ON yesterday.id = today.id AND yesterday.report_day = today.report_day - 1
