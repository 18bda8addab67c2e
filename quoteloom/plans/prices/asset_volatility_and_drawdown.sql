SELECT id, count(*) AS close_days, count(log_return) AS return_days, stddev_samp(log_return) AS volatility,
       max(drawdown) AS max_drawdown,
       first(report_day ORDER BY drawdown DESC, report_day) FILTER (drawdown > 0) AS trough_day
FROM (
    SELECT *, 1 - close_price / max(close_price) OVER (PARTITION BY id ORDER BY report_day) AS drawdown
    FROM {{daily_returns}}
)
GROUP BY id
