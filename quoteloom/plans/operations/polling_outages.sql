-- The failures of one outage have the same number of successes before them.
WITH replies AS (
    SELECT *, count(*) FILTER (status = 200) OVER poller AS successes, lead(fetched_at) OVER poller AS next_at
    FROM (SELECT DISTINCT * FROM api_responses)
    WINDOW poller AS (PARTITION BY poller_id ORDER BY fetched_at, response_id)
)
SELECT poller_id, first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
       min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS failures,
       count(*) FILTER (status = 429) AS throttled, last(next_at ORDER BY fetched_at, response_id) AS recovered_at
FROM replies
WHERE status IS DISTINCT FROM 200
GROUP BY poller_id, successes
