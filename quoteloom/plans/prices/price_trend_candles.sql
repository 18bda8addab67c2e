SELECT id, grain, date_trunc(grain, quoted_at) AS bucket_start,
       first(current_price ORDER BY quoted_at, quote_id) AS open_price,
       min(current_price) AS low_price, max(current_price) AS high_price,
       last(current_price ORDER BY quoted_at, quote_id) AS close_price, count(*) AS quotes
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM {{priced_quotes}})
GROUP BY ALL
