-- Leaves out payload, whose spelling is open.
SELECT poll_id, 'market_data' AS msg_key, max(quoted_at) AS msg_ts, count(*) AS quotes,
       string_agg(id, ',' ORDER BY quote_id) AS id_list
FROM (SELECT DISTINCT * FROM quote_history)
GROUP BY poll_id
