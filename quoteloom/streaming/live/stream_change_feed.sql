WITH states AS (
    SELECT *, (symbol, name, current_price, market_cap, total_volume) AS fields
    FROM (SELECT * FROM {{state_after_each_batch}} UNION ALL BY NAME SELECT *, 0 AS step FROM market_state)
)
SELECT batch_no, if(row_number() OVER asset = 1, 'insert', 'update') AS change_type,
       id, symbol, name, current_price, market_cap, total_volume, quoted_at,
       lag(current_price) OVER asset AS old_price, lag(market_cap) OVER asset AS old_market_cap
FROM states
WINDOW asset AS (PARTITION BY id ORDER BY step)
QUALIFY step > 0 AND fields IS DISTINCT FROM lag(fields) OVER asset
