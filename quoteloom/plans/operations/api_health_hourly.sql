SELECT date_trunc('hour', fetched_at) AS hour_start, endpoint, count(*) AS requests,
       count(*) FILTER (status = 200) AS succeeded, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status IS NULL) AS timed_out, requests - succeeded - throttled - timed_out AS other_errors,
       succeeded / requests AS success_rate, count(DISTINCT poller_id) AS pollers,
       min(rate_limit.remaining / if(rate_limit.allowed > 0, rate_limit.allowed, NULL)) AS least_headroom
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY hour_start, endpoint
