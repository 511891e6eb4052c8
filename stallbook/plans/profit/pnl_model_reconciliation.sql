-- uses: mart_pnl, pnl_flat_rate, category_rate_pnl
WITH mart AS (
    SELECT upper(account) AS account, date, sum(orders_sum)::BIGINT AS mart_revenue,
           sum(profit_cond_sales_minus_adv_spend)::BIGINT AS mart_profit
    FROM mart_pnl GROUP BY 1, 2
)
SELECT account, date, mart_revenue, f.orders_sum AS flat_revenue, c.revenue AS category_revenue,
       mart_profit, f.profit_cond_sales_minus_adv_spend AS flat_profit,
       c.profit_cond_minus_adv_spend AS category_profit,
       greatest(mart_profit, flat_profit, category_profit) - least(mart_profit, flat_profit, category_profit)
           AS profit_spread
FROM mart FULL JOIN pnl_flat_rate f USING (account, date) FULL JOIN category_rate_pnl c USING (account, date)
WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-01-27'
