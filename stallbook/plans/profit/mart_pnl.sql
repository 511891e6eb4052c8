WITH sums AS (
    SELECT account, sum(orders_sum_rub) AS orders_sum, sum(d.sales_sum) AS sales_sum,
           sum(profit_by_cond_orders) AS profit_by_ind_cond_orders,
           sum(profit_by_cond_sales) AS profit_by_ind_cond_sales,
           sum(d.sales_count) AS sales_count, sum(orders_count) AS order_count,
           sum(d.adv_spend) AS adv_spend, sum(d.bonuses) AS bonuses,
           sum(profit_by_cond_sales) - sum(d.adv_spend) AS profit_cond_sales_minus_adv_spend,
           sum(orders_count * purchase_price) AS cost_price_orders,
           sum(d.sales_count * purchase_price) AS cost_price_sales,
           sum(profit_by_orders) AS general_profit_orders, date
    FROM product_days d WHERE account <> '0' AND date IS NOT NULL GROUP BY account, date
)
SELECT account, coalesce(round(COLUMNS(* EXCLUDE (account, date))), 0)::BIGINT, date FROM sums
