-- uses: category_rate_pnl
SELECT * EXCLUDE (effective_profit) FROM category_rate_pnl WHERE date BETWEEN DATE '2026-01-26' AND DATE '2026-01-27'
