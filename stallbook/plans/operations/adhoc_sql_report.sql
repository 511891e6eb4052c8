SELECT coalesce(a.account, '0') AS account, coalesce(a.subject_name, '0') AS subject_name, count(*) AS order_rows,
       count(price_with_disc) AS priced_rows, coalesce(sum(price_with_disc), 0)::DECIMAL(22, 2) AS orders_sum,
       coalesce(round(avg(price_with_disc)::DECIMAL(30, 8), 2), 0)::DECIMAL(12, 2) AS avg_price
FROM mp_orders LEFT JOIN articles a ON nm_id = article_id
WHERE date BETWEEN DATE '2025-12-29' AND DATE '2026-01-27'
GROUP BY a.account, a.subject_name
