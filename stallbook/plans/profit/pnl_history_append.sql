-- uses: mart_pnl
SELECT row_number() OVER (ORDER BY p.date DESC, p.account) AS row_no, COLUMNS(*)::VARCHAR
FROM mart_pnl p
WHERE p.date BETWEEN DATE '2025-12-07' AND DATE '2026-01-27'
