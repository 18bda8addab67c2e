SELECT id, count(*) AS quotes, count(price) AS prices, avg(price) AS mean_price, stddev_samp(price) AS stddev_price,
       min(price) AS min_price, median(price) AS median_price, max(price) AS max_price
FROM (SELECT DISTINCT quote_id, id, if(isfinite(current_price), current_price, NULL) AS price FROM quote_history)
GROUP BY id
