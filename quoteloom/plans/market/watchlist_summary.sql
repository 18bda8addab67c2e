SELECT watchlist_id, title, count(e.id) AS listed, count(s.id) AS known,
       sum(market_cap) FILTER (isfinite(market_cap) AND market_cap > 0) AS total_market_cap,
       first(s.id ORDER BY market_cap DESC, s.id) FILTER (isfinite(market_cap) AND market_cap > 0) AS top_id,
       min(processed_at) AS oldest_update
FROM watchlists
LEFT JOIN {{watchlist_entries}} e USING (watchlist_id)
LEFT JOIN market_state s ON s.id = e.id
GROUP BY watchlist_id, title
