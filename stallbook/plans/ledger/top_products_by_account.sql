-- uses: ledger_lines
WITH products AS (
    SELECT account, month_start, nm_id, coalesce(sum(sign * retail_amount), 0)::DECIMAL(22, 2) AS revenue,
           count(*) FILTER (sign = 1) AS sale_lines, count(*) FILTER (sign = -1) AS return_lines
    FROM ledger_lines WHERE date_from IS NOT NULL AND sign <> 0 AND nm_id <> 0 GROUP BY ALL
)
SELECT account, month_start, (row_number() OVER (month ORDER BY revenue DESC, nm_id))::INTEGER AS place,
       nm_id, revenue, sale_lines, return_lines, revenue::DOUBLE / nullif(sum(revenue) OVER month, 0) AS share
FROM products
WINDOW month AS (PARTITION BY account, month_start)
QUALIFY place <= 5
