-- uses: monthly_records, current_funnel
WITH snapshots AS (
    SELECT * FROM monthly_records
    WHERE nm_id IS NOT NULL AND first_day IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nm_id, account, date ORDER BY page_id DESC, position DESC) = 1
), compared AS (
    SELECT m.nm_id, m.account, m.first_day AS period_start, m.date AS period_end,
           coalesce(m.order_count, 0) AS month_orders, coalesce(m.orders_sum, 0) AS month_sum,
           count(d.record_id) AS day_count, coalesce(sum(d.order_count), 0)::BIGINT AS daily_orders,
           coalesce(sum(d.orders_sum), 0)::BIGINT AS daily_sum
    FROM snapshots m
    LEFT JOIN current_funnel d ON d.nm_id = m.nm_id AND d.account = m.account AND d.date BETWEEN m.first_day AND m.date
    GROUP BY ALL
)
SELECT *, month_orders = daily_orders AND month_sum = daily_sum AS agrees FROM compared
