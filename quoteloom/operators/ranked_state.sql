-- The current state ranked by market cap: null and NaN last, ties by id.
SELECT row_number() OVER (ORDER BY if(isnan(market_cap), NULL, -market_cap), id) AS cap_rank, *
FROM market_state
