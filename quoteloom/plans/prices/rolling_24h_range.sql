SELECT *, min(current_price) OVER trailing_day AS low_24h, max(current_price) OVER trailing_day AS high_24h,
       count(*) OVER trailing_day AS quotes_24h,
       (max({'at': quoted_at, 'no': quote_id, 'price': current_price}) OVER before_that).price AS price_24h_ago
FROM {{priced_quotes}}
WINDOW trailing_day AS (PARTITION BY id ORDER BY epoch_us(quoted_at) RANGE 86399999999 PRECEDING),
       before_that AS (PARTITION BY id ORDER BY epoch_us(quoted_at)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 86400000000 PRECEDING)
