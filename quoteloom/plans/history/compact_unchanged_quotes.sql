WITH marked AS (
    SELECT *, [current_price, market_cap, total_volume] IS DISTINCT FROM
              lag([current_price, market_cap, total_volume]) OVER asset AS starts
    FROM (SELECT DISTINCT * FROM quote_history)
    WINDOW asset AS (PARTITION BY id ORDER BY quoted_at, quote_id)
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY id ORDER BY quoted_at, quote_id) AS stretch FROM marked
)
SELECT id, first(quote_id ORDER BY quoted_at, quote_id) AS first_quote_id, min(quoted_at) AS valid_from,
       lead(min(quoted_at)) OVER (PARTITION BY id ORDER BY stretch) AS valid_to, max(quoted_at) AS last_seen_at,
       current_price, market_cap, total_volume, count(*) AS quotes
FROM numbered
GROUP BY id, stretch, current_price, market_cap, total_volume
