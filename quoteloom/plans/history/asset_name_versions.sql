WITH starts AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM quote_history WHERE symbol IS NOT NULL AND name IS NOT NULL)
    QUALIFY [symbol, name] IS DISTINCT FROM lag([symbol, name]) OVER (PARTITION BY id ORDER BY quoted_at, quote_id)
)
SELECT id, (row_number() OVER asset)::INT AS version_no, symbol, name, quoted_at AS valid_from,
       lead(quoted_at) OVER asset AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW asset AS (PARTITION BY id ORDER BY quoted_at, quote_id)
