WITH known AS {{daily_returns}}, calendar AS (
    SELECT id, unnest(generate_series(min(report_day), max(report_day), INTERVAL 1 DAY))::DATE AS report_day
    FROM known
    GROUP BY id
), filled AS (
    SELECT c.id, c.report_day, k.close_price, k.report_day < c.report_day AS carried
    FROM calendar c
    ASOF JOIN known k ON k.id = c.id AND k.report_day <= c.report_day
)
SELECT *, if(count(*) OVER last_7 = 7, avg(close_price) OVER last_7, NULL) AS mean_7d,
       if(count(*) OVER last_30 = 30, avg(close_price) OVER last_30, NULL) AS mean_30d
FROM filled
WINDOW last_7 AS (PARTITION BY id ORDER BY report_day ROWS 6 PRECEDING),
       last_30 AS (PARTITION BY id ORDER BY report_day ROWS 29 PRECEDING)
