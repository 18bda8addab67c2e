-- Every message with its key, text and payload, and the payload's elements if it is well-formed.
WITH texts AS (
    SELECT *, try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS raw_text FROM topic_messages
), flagged AS (
    SELECT *, coalesce(length(raw_text) >= 3 AND raw_text LIKE 'b''%''', false) AS wrapped FROM texts
), payloads AS (
    SELECT *, if(wrapped, regexp_replace(raw_text[3:-2], '\\([\\''])', '\1', 'g'), raw_text) AS payload FROM flagged
), documents AS (
    SELECT *, try_cast(payload AS JSON) AS document FROM payloads
), listed AS (
    SELECT *, CASE json_type(document) WHEN 'OBJECT' THEN [document] WHEN 'ARRAY' THEN document -> '$[*]' END AS items
    FROM documents
)
SELECT * EXCLUDE (items),
       if(len([1 FOR item IN items IF json_type(item) NOT IN ('OBJECT', 'NULL')]) = 0, items, NULL) AS elements
FROM listed
