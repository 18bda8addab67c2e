WITH listed AS (
    SELECT * FROM quote_history
    QUALIFY row_number() OVER (PARTITION BY poll_id, id ORDER BY quoted_at DESC, quote_id DESC) = 1
)
SELECT poll_id,
       (row_number() OVER (PARTITION BY poll_id ORDER BY if(isnan(market_cap), NULL, -market_cap), id))::INT
           AS cap_rank,
       id, quoted_at, current_price, market_cap
FROM listed
QUALIFY cap_rank <= 100
