WITH quotes AS (
    SELECT 'reply' AS feed, id, current_price, fetched_at AS moment, [response_id, pos] AS place
    FROM {{scan_landed_responses}}
    UNION ALL
    SELECT 'topic', id, current_price, msg_ts, [partition_id, msg_offset, pos]
    FROM {{message_quotes}}
    WHERE key_text = 'market_data'
    UNION ALL
    SELECT 'batch', id, current_price, quoted_at, [quote_id] FROM quote_batches
), hours AS (
    SELECT feed, id, date_trunc('hour', moment) AS hour_start, arg_max(current_price, (moment, place)) AS price
    FROM quotes
    WHERE id IS NOT NULL AND isfinite(current_price) AND current_price > 0
    GROUP BY ALL
)
SELECT id, hour_start,
       max(price) FILTER (feed = 'reply') AS reply_price,
       max(price) FILTER (feed = 'topic') AS topic_price,
       max(price) FILTER (feed = 'batch') AS batch_price,
       count(*)::INT AS feeds, median(price) AS consensus_price, max(price) / min(price) AS price_ratio
FROM hours
GROUP BY ALL
