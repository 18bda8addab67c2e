WITH replies AS (
    SELECT DISTINCT response_id, fetched_at, try_cast(body AS JSON) AS document
    FROM api_responses
    WHERE endpoint = 'markets' AND status = 200
), listed AS (
    SELECT *, CASE json_type(document) WHEN 'OBJECT' THEN [document] WHEN 'ARRAY' THEN document -> '$[*]' END AS items
    FROM replies
), elements AS (
    SELECT response_id, fetched_at, unnest(items) AS element, unnest(range(len(items)))::INT AS pos
    FROM listed
    WHERE len([1 FOR item IN items IF json_type(item) NOT IN ('OBJECT', 'NULL')]) = 0
)
SELECT response_id, pos, fetched_at,
       element ->> 'id' AS id, element ->> 'symbol' AS symbol, element ->> 'name' AS name,
       try_cast((element -> 'current_price')::VARCHAR AS DOUBLE) AS current_price,
       try_cast((element -> 'market_cap')::VARCHAR AS DOUBLE) AS market_cap,
       try_cast((element -> 'total_volume')::VARCHAR AS DOUBLE) AS total_volume
FROM elements
