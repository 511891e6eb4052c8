-- uses: mart_pnl
SELECT * FROM mart_pnl WHERE date BETWEEN DATE '2025-12-29' AND DATE '2026-01-27'
