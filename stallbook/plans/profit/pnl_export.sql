-- uses: mart_pnl
SELECT row_number() OVER (ORDER BY date, account) AS row_no, * FROM mart_pnl WHERE date >= DATE '2025-12-01'
