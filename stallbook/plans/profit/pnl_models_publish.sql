-- uses: flat_rate_pnl, category_rate_pnl
SELECT model, row_number() OVER (PARTITION BY model ORDER BY date, account) AS row_no, account, date,
       adv_spend, bonuses, * EXCLUDE (model, account, date, adv_spend, bonuses)
FROM (
    SELECT 'flat' AS model, * FROM flat_rate_pnl
    UNION ALL BY NAME
    SELECT 'category' AS model, * EXCLUDE (effective_profit) FROM category_rate_pnl
    UNION ALL BY NAME
    SELECT 'effective' AS model, * EXCLUDE (effective_profit) REPLACE (effective_profit AS profit_by_cond_general_orders)
    FROM category_rate_pnl
)
WHERE date >= DATE '2025-12-01'
