-- A token that is a valid JSON escape is decoded by the JSON parser; a lone surrogate is not valid.
WITH tokenized AS (
    SELECT DISTINCT quote_id, id, name AS old_name,
           regexp_extract_all(name,
               '(?s)\\\\|\\u[dD][89abAB][[:xdigit:]]{2}\\u[dD][c-fC-F][[:xdigit:]]{2}|\\u[[:xdigit:]]{4}|.') AS tokens
    FROM quote_history
    WHERE contains(name, '\')
)
SELECT quote_id, id, old_name,
       array_to_string([coalesce(try_cast('"' || token || '"' AS JSON) ->> '$', token) FOR token IN tokens], '')
           AS new_name
FROM tokenized
WHERE new_name <> old_name
