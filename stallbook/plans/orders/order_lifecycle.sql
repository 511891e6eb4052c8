-- uses: ledger_lines
WITH ordered AS (
    SELECT srid, min(date) AS order_date FROM mp_orders GROUP BY srid
), sold AS (
    SELECT srid, min(date) FILTER (is_realization) AS sale_date, min(date) FILTER (NOT is_realization) AS return_date
    FROM mp_sales GROUP BY srid
), settled AS (
    SELECT srid, max(date_from) AS last_settled, count(*) AS lines, sum(net) AS paid FROM ledger_lines GROUP BY srid
)
SELECT srid,
       CASE WHEN return_date IS NOT NULL THEN 'returned' WHEN sale_date IS NOT NULL THEN 'sold'
            WHEN lines > 0 THEN 'charged' ELSE 'open' END AS status,
       order_date, sale_date, return_date, last_settled, coalesce(lines, 0) AS ledger_lines,
       coalesce(paid, 0)::DECIMAL(22, 2) AS net_payout
FROM ordered FULL JOIN sold USING (srid) FULL JOIN settled USING (srid)
WHERE srid <> ''
