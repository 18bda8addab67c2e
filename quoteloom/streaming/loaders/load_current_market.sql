-- Leaves out processed_at, a clock time.
WITH newest AS (
    SELECT id, symbol, name, current_price, market_cap, total_volume, msg_ts AS quoted_at
    FROM {{message_quotes}}
    WHERE key_text = 'market_data' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_ts DESC, partition_id DESC, msg_offset DESC, pos DESC) = 1
), merged AS (
    SELECT * FROM newest
    UNION ALL BY NAME
    SELECT * EXCLUDE (processed_at) FROM market_state ANTI JOIN newest USING (id)
)
SELECT (row_number() OVER (ORDER BY if(isnan(market_cap), NULL, -market_cap), id))::INT AS cap_rank, *
FROM merged
QUALIFY cap_rank <= 100
