WITH newest AS {{newest_incoming_quotes}}
SELECT q.* EXCLUDE (quote_id),
       CASE WHEN s.id IS NULL THEN 'inserted'
            WHEN (q.symbol, q.name, q.current_price, q.market_cap, q.total_volume) IS NOT DISTINCT FROM
                 (s.symbol, s.name, s.current_price, s.market_cap, s.total_volume) THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM newest q
LEFT JOIN market_state s ON s.id = q.id
UNION ALL BY NAME
SELECT * EXCLUDE (processed_at), 'kept' AS outcome FROM market_state ANTI JOIN newest USING (id)
