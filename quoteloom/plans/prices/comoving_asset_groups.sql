WITH RECURSIVE links AS (
    SELECT unnest([id_a, id_b]) AS here, unnest([id_b, id_a]) AS there
    FROM {{top_100_return_correlations}}
    WHERE correlation >= 0.8
), reached (id, other) AS (
    SELECT id, id FROM {{ranked_state}} WHERE cap_rank <= 100
    UNION
    SELECT id, there FROM reached JOIN links ON here = other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
