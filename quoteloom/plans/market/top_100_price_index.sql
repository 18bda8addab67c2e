WITH closes AS (
    SELECT quoted_at::DATE AS report_day, dense_rank() OVER (ORDER BY report_day) AS day_no,
           id, current_price, market_cap
    FROM quote_history
    WHERE isfinite(market_cap) AND market_cap > 0 AND isfinite(current_price) AND current_price > 0
    QUALIFY row_number() OVER (PARTITION BY report_day, id ORDER BY quoted_at DESC, quote_id DESC) = 1
), basket AS (
    SELECT later.report_day, later.current_price / earlier.current_price AS price_ratio, earlier.market_cap AS weight
    FROM closes later
    JOIN closes earlier ON earlier.id = later.id AND earlier.day_no = later.day_no - 1
    QUALIFY row_number() OVER (PARTITION BY later.report_day ORDER BY weight DESC, later.id) <= 100
), moves AS (
    SELECT report_day, count(weight)::INT AS members, coalesce(sum(price_ratio * weight) / sum(weight), 1) AS growth
    FROM (SELECT DISTINCT report_day FROM closes)
    LEFT JOIN basket USING (report_day)
    GROUP BY report_day
)
SELECT *, 100 * product(growth) OVER (ORDER BY report_day) AS index_level FROM moves
