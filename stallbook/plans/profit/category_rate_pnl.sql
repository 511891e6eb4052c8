-- uses: product_unit_economics, unit_economics_effective_rate, sales_by_account
-- The category-rate model for all days, with the order profit at the rate in force as an extra column.
WITH ordered AS (
    SELECT coalesce(c.account, '0') AS account, c.date, sum(revenue) AS revenue, sum(c.order_profit) AS order_profit,
           sum(e.order_profit) AS effective_profit, sum(c.orders_count) AS orders_count, sum(purchase_cost) AS cost
    FROM product_unit_economics c
    JOIN unit_economics_effective_rate e ON e.article_id IS NOT DISTINCT FROM c.article_id AND e.date = c.date
    GROUP BY 1, 2
), measures AS (
    SELECT account, revenue, sum_sales, order_profit AS profit_by_cond_general_orders,
           sales_profit AS profit_by_cond_general_sales, buyouts AS buyot_count, orders_count, adv_spend, bonuses,
           coalesce(sales_profit, 0) + coalesce(bonuses, 0) - coalesce(adv_spend, 0) AS profit_cond_minus_adv_spend,
           cost AS purchase_orders_price, purchase_sales_price, non_cond_profit, effective_profit,
           100 * (sales_profit + bonuses - adv_spend) / nullif(round(revenue, 9), 0) AS share, date
    FROM ordered LEFT JOIN sales_by_account USING (account, date)
)
SELECT account, coalesce(round(COLUMNS(* EXCLUDE (account, share, date))::DECIMAL(30, 7)), 0)::BIGINT,
       coalesce(round(share::DECIMAL(30, 9), 2), 0)::DECIMAL(10, 2) AS profit_percent, date
FROM measures
