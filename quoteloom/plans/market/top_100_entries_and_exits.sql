WITH closes AS (
    SELECT quoted_at::DATE AS list_day, id, last(market_cap ORDER BY quoted_at, quote_id) AS market_cap
    FROM quote_history
    WHERE isfinite(market_cap)
    GROUP BY ALL
), lists AS (
    SELECT *, (row_number() OVER (PARTITION BY list_day ORDER BY market_cap DESC, id))::INT AS cap_rank
    FROM closes
    QUALIFY cap_rank <= 100
), day_pairs AS (
    SELECT list_day AS report_day, lag(list_day) OVER (ORDER BY list_day) AS previous_day
    FROM (SELECT DISTINCT list_day FROM lists)
)
SELECT report_day, id, previous_day, if(list_day = report_day, 'entered', 'exited') AS movement, cap_rank, market_cap
FROM day_pairs
JOIN lists ON list_day IN (report_day, previous_day)
WHERE previous_day IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY report_day, id) = 1
