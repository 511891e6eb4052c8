-- uses: ordered_product_days, rate_versions
WITH rates AS (
    SELECT subject_name, avg(rate) FILTER (date_from <= DATE '2026-01-01') AS earlier,
           avg(rate) FILTER (date_from >= DATE '2026-01-01') AS later
    FROM rate_versions GROUP BY subject_name
)
SELECT article_id, date, account, price,
       CASE sign(date - DATE '2026-01-01') WHEN -1 THEN earlier WHEN 1 THEN later END AS rate, orders_count, revenue,
       round((price - price * (6 + rate) / 100 - cost)::DECIMAL(30, 8))::BIGINT AS unit_profit,
       unit_profit * orders_count AS order_profit, orders_count * cost AS purchase_cost
FROM ordered_product_days LEFT JOIN rates USING (subject_name)
