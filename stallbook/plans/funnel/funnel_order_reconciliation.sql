-- uses: current_funnel
WITH lines AS (
    SELECT article_id AS nm_id, date, count(DISTINCT nullif(srid, '')) AS orders
    FROM mp_orders WHERE article_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT nm_id, date, record_id IS NOT NULL AS in_funnel, coalesce(order_count, 0) AS funnel_orders,
       coalesce(orders, 0) AS line_orders, funnel_orders - line_orders AS difference
FROM current_funnel FULL JOIN lines USING (nm_id, date)
WHERE funnel_orders <> line_orders
