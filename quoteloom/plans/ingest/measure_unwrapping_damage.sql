WITH snapshots AS (
    SELECT msg_ts::DATE AS msg_day, elements, try_cast(stripped AS JSON) AS lossy,
           if(json_type(lossy) = 'OBJECT', [lossy], lossy -> '$[*]') AS lossy_elements
    FROM {{message_payloads}}
    JOIN {{unwrap_payloads}} USING (partition_id, msg_offset)
    WHERE key_text = 'market_data' AND elements IS NOT NULL
)
SELECT msg_day, count(*) AS snapshots, sum(len(elements))::BIGINT AS quotes,
       count(*) FILTER (lossy IS NULL) AS lost_snapshots,
       sum(if(lossy IS NULL, len(elements), 0))::BIGINT AS lost_quotes,
       sum(len([1 FOR element, place IN elements
                IF (element ->> 'name') <> (lossy_elements[place] ->> 'name')]))::BIGINT AS garbled_names
FROM snapshots
GROUP BY msg_day
