SELECT cap_rank, (cap_rank - 1) // 100 + 1 AS page_no, ((cap_rank - 1) % 100 + 1)::INT AS page_position,
       id, symbol, name, current_price, market_cap, total_volume
FROM {{ranked_state}}
