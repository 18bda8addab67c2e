WITH closes AS (
    SELECT quoted_at::DATE AS report_day, id, market_cap, total_volume AS volume
    FROM quote_history
    WHERE isfinite(market_cap) AND market_cap > 0
    QUALIFY row_number() OVER (PARTITION BY report_day, id ORDER BY quoted_at DESC, quote_id DESC) = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY report_day ORDER BY market_cap DESC, id) AS cap_rank FROM closes
)
SELECT report_day, count(*) AS assets, sum(market_cap) AS total_market_cap,
       coalesce(sum(volume) FILTER (isfinite(volume) AND volume >= 0), 0) AS total_volume,
       first(id ORDER BY cap_rank) AS leader_id,
       max(market_cap) / sum(market_cap) AS leader_share,
       sum(market_cap) FILTER (cap_rank <= 10) / sum(market_cap) AS top_10_share,
       sum(market_cap) FILTER (cap_rank <= 100) / sum(market_cap) AS top_100_share
FROM ranked
GROUP BY report_day
