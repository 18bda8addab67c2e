WITH quotes AS {{priced_quotes}}, days AS (
    SELECT id, quoted_at::DATE AS quote_day, count(*) AS n, list(current_price ORDER BY current_price) AS prices
    FROM quotes
    GROUP BY ALL
)
SELECT q.*, (prices[(n + 1) // 2] + prices[n // 2 + 1]) / 2 AS day_median, current_price / day_median AS ratio,
       n AS day_quotes
FROM quotes q
JOIN days d ON d.id = q.id AND d.quote_day = q.quoted_at::DATE
WHERE n >= 3 AND (ratio > 1.5 OR ratio < 1 / 1.5::DOUBLE)
