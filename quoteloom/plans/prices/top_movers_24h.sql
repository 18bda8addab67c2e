WITH aged AS (
    SELECT *, (epoch_us(max(quoted_at) OVER ()) - epoch_us(quoted_at)) // 86400000000 AS days_old FROM {{priced_quotes}}
), moves AS (
    SELECT id, last(current_price ORDER BY quoted_at, quote_id) FILTER (days_old = 1) AS base_price,
           last(current_price ORDER BY quoted_at, quote_id) FILTER (days_old = 0) AS last_price,
           last_price / base_price - 1 AS relative_change
    FROM aged
    GROUP BY id
)
SELECT if(relative_change > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY side ORDER BY abs(relative_change) DESC, id))::INT AS move_rank, *
FROM moves
WHERE relative_change <> 0
QUALIFY move_rank <= 10
