WITH boards AS (
    SELECT *,
           (row_number() OVER (PARTITION BY step ORDER BY if(isnan(market_cap), NULL, -market_cap), id))::INT
               AS cap_rank
    FROM {{state_after_each_batch}}
    QUALIFY cap_rank <= 100
)
SELECT b.batch_no, b.cap_rank, b.id, b.name, b.current_price, b.market_cap, p.cap_rank AS previous_rank
FROM boards b
LEFT JOIN boards p ON p.id = b.id AND p.step = b.step - 1
