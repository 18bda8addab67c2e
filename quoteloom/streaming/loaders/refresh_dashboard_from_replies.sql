WITH quotes AS (
    SELECT *, fetched_at::DATE AS report_day, (fetched_at, response_id, pos) AS arrival
    FROM {{scan_landed_responses}}
    WHERE id IS NOT NULL
), days AS (
    SELECT id, report_day, list(current_price ORDER BY arrival) AS series
    FROM quotes
    WHERE isfinite(current_price) AND current_price > 0
    GROUP BY ALL
), walked AS (
    -- Folds all prices up to the end of the day into the anchor and the number of its moves.
    SELECT *, list_reduce(
        [[price, 0] FOR price IN so_far],
        lambda held, next: if(abs(next[1] / held[1] - 1) >= 0.05, [next[1], held[2] + 1], held)
    )[2]::BIGINT AS moves
    FROM (SELECT *, flatten(list(series) OVER (PARTITION BY id ORDER BY report_day)) AS so_far FROM days)
), caps AS (
    SELECT runs.report_day, id, arg_max_null(if(isnan(market_cap), NULL, market_cap), arrival) AS market_cap
    FROM (SELECT DISTINCT report_day FROM quotes) runs JOIN quotes ON quotes.report_day <= runs.report_day
    GROUP BY ALL
), boards AS (
    SELECT id, report_day,
           row_number() OVER (PARTITION BY report_day ORDER BY market_cap DESC NULLS LAST, id)::INT AS cap_rank
    FROM caps
    QUALIFY cap_rank <= 100
)
SELECT id, report_day, series[1] AS open_price, list_min(series) AS low_price, list_max(series) AS high_price,
       series[-1] AS close_price, len(series) AS prices,
       moves - lag(moves, 1, 0) OVER (PARTITION BY id ORDER BY report_day) AS alerts, cap_rank
FROM walked LEFT JOIN boards USING (id, report_day)
