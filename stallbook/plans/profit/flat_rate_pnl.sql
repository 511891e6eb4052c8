-- uses: current_funnel, daily_costs, ad_spend_split_by_day
WITH ordered AS (
    SELECT upper(account) AS account, f.date, sum(f.orders_sum) AS orders_sum, sum(f.order_count) AS order_count,
           sum(f.order_count * highest) AS cost_price_orders
    FROM current_funnel f LEFT JOIN daily_costs c ON c.local_vendor_code = wild AND c.date = f.date
    GROUP BY 1, 2
), sold AS (
    SELECT upper(account) AS account, date, sum(price_with_disc) AS sales_sum, count(*) AS sales_count,
           count(price_with_disc) * avg(highest) AS cost_price_sales
    FROM mp_sales JOIN articles ON nm_id = article_id LEFT JOIN daily_costs USING (local_vendor_code, date)
    WHERE is_realization GROUP BY 1, 2
), general AS (
    SELECT upper(a.account) AS account, date, sum(sum_net_profit) AS general_profit_orders
    FROM product_days JOIN articles a ON nm_id = article_id GROUP BY 1, 2
), measures AS (
    SELECT account, orders_sum, sales_sum,
           0.68 * orders_sum::BIGINT - cost_price_orders AS profit_by_ind_cond_orders,
           round(0.68 * sales_sum, 2) - cost_price_sales AS profit_by_ind_cond_sales,
           sales_count, order_count, adv_spend, bonuses,
           profit_by_ind_cond_sales - adv_spend AS profit_cond_sales_minus_adv_spend,
           cost_price_orders, cost_price_sales, general_profit_orders, date
    FROM ordered
    LEFT JOIN sold USING (account, date)
    LEFT JOIN general USING (account, date)
    LEFT JOIN ad_spend_split_by_day USING (account, date)
)
SELECT account, coalesce(round(COLUMNS(* EXCLUDE (account, date))::DECIMAL(30, 7)), 0)::BIGINT, date
FROM measures
