WITH quotes AS (
    SELECT DISTINCT *, quoted_at::DATE <= max(quoted_at::DATE) OVER () - 30 AS expired,
           date_trunc('hour', quoted_at) AS hour_start,
           coalesce(isfinite(current_price) AND current_price > 0, false) AS priced
    FROM quote_history
)
SELECT * EXCLUDE (hour_start, priced)
FROM quotes
WINDOW own AS (PARTITION BY id, hour_start), alike AS (PARTITION BY id, hour_start, priced)
QUALIFY NOT expired
    OR row_number() OVER (own ORDER BY quoted_at DESC, quote_id DESC) = 1
    OR priced AND 1 IN (
        row_number() OVER (alike ORDER BY quoted_at, quote_id),
        row_number() OVER (alike ORDER BY quoted_at DESC, quote_id DESC),
        row_number() OVER (alike ORDER BY current_price, quoted_at, quote_id),
        row_number() OVER (alike ORDER BY current_price DESC, quoted_at, quote_id)
    )
