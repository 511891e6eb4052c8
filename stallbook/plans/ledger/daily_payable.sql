-- uses: ledger_lines
SELECT date_from, account, count(*) AS line_count,
       sum(sale_pay) - sum(return_pay) - sum(delivery_rub) - sum(penalty) - sum(deduction) AS payable,
       sum(loan) AS repaid
FROM ledger_lines
WHERE date_from IS NOT NULL
GROUP BY ALL
