WITH sold AS (
    SELECT srid, count(*) AS n, sum(price_with_disc) AS amount
    FROM mp_sales WHERE is_realization AND srid <> '' GROUP BY srid
), settled AS (
    SELECT srid, count(*) AS n, sum(retail_amount) AS amount
    FROM daily_ledger WHERE doc_type_name = 'Продажа' AND srid <> '' GROUP BY srid
), compared AS (
    SELECT srid, coalesce(s.n, 0) AS sale_rows, coalesce(l.n, 0) AS ledger_lines,
           coalesce(s.amount, 0)::DECIMAL(22, 2) AS sale_amount, coalesce(l.amount, 0)::DECIMAL(22, 2) AS ledger_amount
    FROM sold s FULL JOIN settled l USING (srid)
)
SELECT srid,
       CASE WHEN ledger_lines = 0 THEN 'not_settled' WHEN sale_rows = 0 THEN 'no_sale'
            WHEN sale_rows <> ledger_lines THEN 'count_differs' ELSE 'amount_differs' END AS status,
       * EXCLUDE (srid), (ledger_amount - sale_amount)::DECIMAL(22, 2) AS difference
FROM compared
WHERE sale_rows <> ledger_lines OR sale_amount <> ledger_amount
