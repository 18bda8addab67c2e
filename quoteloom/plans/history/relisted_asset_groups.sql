WITH RECURSIVE asset_labels AS (
    SELECT DISTINCT id,
           [translate(trim(part, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR part IN [symbol, name]] AS parts
    FROM quote_history
), links AS (
    SELECT a.id AS id_a, b.id AS id_b
    FROM asset_labels a JOIN asset_labels b USING (parts)
    WHERE parts[1] <> '' AND parts[2] <> ''
), reached (id, other) AS (
    SELECT DISTINCT id, id FROM asset_labels
    UNION
    SELECT id, id_b FROM reached JOIN links ON id_a = other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
