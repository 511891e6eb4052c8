-- uses: category_rate_pnl
SELECT * EXCLUDE (effective_profit) REPLACE (effective_profit AS profit_by_cond_general_orders)
FROM category_rate_pnl
WHERE date BETWEEN DATE '2025-12-29' AND DATE '2026-01-27'
