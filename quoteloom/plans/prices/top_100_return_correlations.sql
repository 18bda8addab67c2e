WITH top_returns AS (
    SELECT * FROM {{daily_returns}}
    WHERE log_return IS NOT NULL AND id IN (SELECT id FROM {{ranked_state}} WHERE cap_rank <= 100)
)
SELECT a.id AS id_a, b.id AS id_b, count(*) AS common_days,
       if(count(DISTINCT a.log_return) > 1 AND count(DISTINCT b.log_return) > 1,
          corr(a.log_return, b.log_return), NULL) AS correlation
FROM top_returns a
JOIN top_returns b ON b.report_day = a.report_day AND a.id < b.id
GROUP BY ALL
HAVING count(*) >= 10
