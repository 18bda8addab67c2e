WITH quotes AS (
    SELECT * FROM quote_history WHERE isfinite(market_cap)
), standing AS (
    SELECT *
    FROM (SELECT DISTINCT quoted_at::DATE AS report_day FROM quotes)
    JOIN quotes ON quoted_at::DATE <= report_day
    QUALIFY row_number() OVER (PARTITION BY report_day, id ORDER BY quoted_at DESC, quote_id DESC) = 1
)
SELECT report_day, (row_number() OVER (PARTITION BY report_day ORDER BY market_cap DESC, id))::INT AS cap_rank,
       id, name, current_price, market_cap, quoted_at
FROM standing
QUALIFY cap_rank <= 100
