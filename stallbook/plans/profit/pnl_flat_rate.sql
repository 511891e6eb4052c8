-- uses: flat_rate_pnl
SELECT * FROM flat_rate_pnl WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-01-28'
