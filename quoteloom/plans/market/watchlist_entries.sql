-- The distinct ids that each watchlist names.
SELECT DISTINCT watchlist_id, trim(piece, ' ') AS id
FROM (SELECT watchlist_id, unnest(string_split(asset_ids, ',')) AS piece FROM watchlists)
WHERE trim(piece, ' ') <> ''
