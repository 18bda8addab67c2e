WITH known AS {{daily_returns}}
SELECT t.id, t.report_day AS target_day, count(*)::INT AS training_days,
       last(p.close_price ORDER BY p.report_day) AS previous_close, t.close_price AS actual_close,
       exp(regr_intercept(ln(p.close_price), p.report_day - t.report_day)) AS predicted_close,
       exp(regr_slope(ln(p.close_price), p.report_day - t.report_day)) AS daily_growth
FROM known t
JOIN known p ON p.id = t.id AND p.report_day BETWEEN t.report_day - 14 AND t.report_day - 1
GROUP BY ALL
HAVING count(*) >= 5
