WITH timely AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM quote_batches WHERE id IS NOT NULL AND isfinite(current_price) AND current_price > 0)
    QUALIFY quoted_at = max(quoted_at) OVER (PARTITION BY id ORDER BY batch_no, quoted_at, quote_id)
), with_past AS (
    SELECT *, list(current_price) OVER (PARTITION BY id ORDER BY batch_no, quoted_at, quote_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS past
    FROM timely
)
SELECT quote_id, id, quoted_at, current_price,
       list_reduce(past, lambda anchor, price: if(abs(price / anchor - 1) >= 0.05, price, anchor)) AS anchor_price,
       current_price / anchor_price - 1 AS relative_change
FROM with_past
WHERE abs(relative_change) >= 0.05
