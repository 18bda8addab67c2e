WITH closes AS (
    SELECT id, date_trunc('hour', quoted_at) AS hour_start,
           last(current_price ORDER BY quoted_at, quote_id) AS close_price
    FROM {{priced_quotes}}
    GROUP BY ALL
)
SELECT id, hour_start, close_price,
       list_reduce(so_far, lambda trend, price: 0.2 * price + 0.8 * trend) AS fast_trend,
       list_reduce(so_far, lambda trend, price: 0.02 * price + 0.98 * trend) AS slow_trend
FROM (SELECT *, list(close_price) OVER (PARTITION BY id ORDER BY hour_start) AS so_far FROM closes)
