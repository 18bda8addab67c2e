WITH successes AS (
    SELECT *, (epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER poller) / 1e6 AS waited
    FROM (SELECT DISTINCT * FROM api_responses WHERE status = 200)
    WINDOW poller AS (PARTITION BY poller_id ORDER BY fetched_at, response_id)
)
SELECT poller_id, date_trunc('hour', fetched_at) AS hour_start, count(*) AS successes,
       avg(waited) AS mean_wait_seconds, max(waited) AS longest_wait_seconds
FROM successes
GROUP BY ALL
