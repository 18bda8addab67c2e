WITH newest AS (
    SELECT id, symbol, name, current_price, market_cap, total_volume, fetched_at AS quoted_at,
           count(*) OVER (PARTITION BY id) AS history_rows
    FROM {{scan_landed_responses}}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
)
SELECT * FROM newest
UNION ALL BY NAME
SELECT * EXCLUDE (processed_at), 0 AS history_rows FROM market_state ANTI JOIN newest USING (id)
