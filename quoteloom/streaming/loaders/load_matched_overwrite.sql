-- Leaves out last_updated, a clock time.
WITH quotes AS (
    SELECT * FROM {{message_quotes}} WHERE id IS NOT NULL
), last_batch AS (
    SELECT * FROM {{topic_days}} ORDER BY batch_no DESC LIMIT 1
), stored_ids AS (
    SELECT id FROM quotes WHERE msg_ts::DATE = (SELECT previous_day FROM last_batch)
    UNION
    SELECT id FROM market_state WHERE (SELECT previous_day FROM last_batch) IS NULL
)
SELECT partition_id, msg_offset, pos, id, symbol, name, current_price, market_cap, total_volume,
       id IN (SELECT id FROM stored_ids) AS was_stored
FROM quotes
WHERE msg_ts::DATE = (SELECT batch_day FROM last_batch)
