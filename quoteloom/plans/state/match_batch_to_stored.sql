SELECT q.quote_id, q.id, q.symbol, q.name, q.current_price, q.market_cap, q.total_volume,
       s.id IS NOT NULL AS "matched", s.current_price AS stored_price, s.processed_at AS stored_at
FROM quote_batches q
LEFT JOIN market_state s ON s.id = q.id
