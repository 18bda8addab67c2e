-- Each group's last commit per partition.
SELECT group_name, partition_id, last(next_offset ORDER BY commit_id) AS next_offset
FROM consumer_offsets
GROUP BY ALL
