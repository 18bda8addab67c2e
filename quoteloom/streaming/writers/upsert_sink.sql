-- Leaves out processed_at, a clock time.
WITH newest AS {{newest_incoming_quotes}}
SELECT * FROM newest
UNION ALL BY NAME
SELECT * EXCLUDE (processed_at) FROM market_state ANTI JOIN newest USING (id)
