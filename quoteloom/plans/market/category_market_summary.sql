WITH memberships AS (
    SELECT DISTINCT id, entry ->> '$' AS category
    FROM (SELECT id, unnest(document -> '$.categories[*]') AS entry FROM {{detail_documents}} WHERE age = 1)
    WHERE json_type(entry) = 'VARCHAR' AND (entry ->> '$') <> ''
)
SELECT category, count(*) AS assets, count(s.id) AS valued_assets, sum(market_cap) AS total_market_cap,
       first(s.id ORDER BY market_cap DESC NULLS LAST, s.id) AS top_id
FROM memberships m
LEFT JOIN market_state s ON s.id = m.id AND isfinite(market_cap) AND market_cap > 0
GROUP BY category
