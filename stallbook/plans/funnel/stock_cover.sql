-- uses: current_funnel
WITH recent AS (
    SELECT * FROM current_funnel WHERE date BETWEEN DATE '2025-12-31' AND DATE '2026-01-27'
), stocks AS (
    SELECT nm_id, date AS stock_date, coalesce(stocks_wb, 0) + coalesce(stocks_mp, 0) AS stock
    FROM recent WHERE stocks_wb IS NOT NULL OR stocks_mp IS NOT NULL
    QUALIFY date = max(date) OVER (PARTITION BY nm_id)
), ordered AS (
    SELECT nm_id, coalesce(sum(order_count), 0)::BIGINT AS orders_28d FROM recent GROUP BY nm_id
)
SELECT nm_id, stock_date, stock, orders_28d,
       CASE WHEN orders_28d > 0 THEN 28 * stock / orders_28d END AS cover_days,
       CASE WHEN stock IS NOT NULL THEN greatest(ceil(30 * orders_28d / 28)::BIGINT - stock, 0) END AS reorder_quantity
FROM ordered LEFT JOIN stocks USING (nm_id)
