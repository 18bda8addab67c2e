SELECT id,
       if(json_type(document, 'symbol') = 'VARCHAR', document ->> 'symbol', NULL) AS symbol,
       if(json_type(document, 'name') = 'VARCHAR', document ->> 'name', NULL) AS name,
       if(json_type(document, '$.description.en') = 'VARCHAR', document ->> '$.description.en', NULL) AS description,
       if(regexp_full_match(document ->> 'genesis_date', '\d{4}-\d\d-\d\d'),
          try_cast(document ->> 'genesis_date' AS DATE), NULL) AS genesis_date,
       try_cast((document -> '$.market_data.current_price.usd')::VARCHAR AS DOUBLE) AS price_usd,
       try_cast((document -> '$.market_data.current_price.eur')::VARCHAR AS DOUBLE) AS price_eur,
       try_cast((document -> '$.market_data.market_cap.usd')::VARCHAR AS DOUBLE) AS market_cap_usd,
       try_cast((document -> '$.market_data.total_volume.usd')::VARCHAR AS DOUBLE) AS volume_usd,
       msg_ts, count(*) OVER (PARTITION BY id) AS documents
FROM {{detail_documents}}
QUALIFY age = 1
