SELECT DISTINCT quote_id, batch_no, id,
       CASE WHEN id IS NULL THEN 'null_id'
            WHEN length(id) > 50 THEN 'id_too_long'
            WHEN length(symbol) > 10 THEN 'symbol_too_long'
            WHEN length(name) > 100 THEN 'name_too_long'
            WHEN NOT (isfinite(current_price) AND isfinite(market_cap) AND isfinite(total_volume)) THEN 'not_finite'
            ELSE 'ok' END AS verdict
FROM quote_batches
