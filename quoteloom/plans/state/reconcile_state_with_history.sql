WITH compared AS (
    SELECT coalesce(s.id, h.id) AS id, s.id AS state_id, h.id AS history_id,
           concat_ws(',',
               if(s.symbol IS DISTINCT FROM h.symbol, 'symbol', NULL),
               if(s.name IS DISTINCT FROM h.name, 'name', NULL),
               if(s.current_price IS DISTINCT FROM h.current_price, 'current_price', NULL),
               if(s.market_cap IS DISTINCT FROM h.market_cap, 'market_cap', NULL),
               if(s.total_volume IS DISTINCT FROM h.total_volume, 'total_volume', NULL)) AS unequal,
           s.current_price AS stored_price, s.processed_at AS stored_at, h.current_price AS history_price, h.quoted_at
    FROM market_state s
    FULL JOIN {{latest_quote_per_asset}} h ON h.id = s.id
)
SELECT id,
       CASE WHEN state_id IS NULL THEN 'missing_in_state'
            WHEN history_id IS NULL THEN 'missing_in_history'
            WHEN unequal = '' THEN 'equal'
            ELSE 'differs' END AS finding,
       if(finding = 'differs', unequal, NULL) AS differing_fields,
       stored_price, stored_at, history_price, quoted_at
FROM compared
