SELECT quote_id, id, quoted_at, current_price,
       lag(current_price) OVER (PARTITION BY id ORDER BY quoted_at, quote_id) AS previous_price,
       current_price - previous_price AS price_change,
       price_change / nullif(previous_price, 0) AS relative_change
FROM (SELECT DISTINCT * FROM quote_history WHERE isfinite(current_price))
