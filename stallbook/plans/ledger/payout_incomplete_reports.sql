-- uses: ledger_lines
SELECT date_from, account, count(*) AS line_count,
       concat_ws(',', if(count(sale_pay) = 0, 'sales_pay', NULL), if(count(return_pay) = 0, 'returns_pay', NULL),
                 if(count(delivery_rub) = 0, 'delivery_rub', NULL), if(count(penalty) = 0, 'penalty', NULL),
                 if(count(deduction) = 0, 'deduction', NULL)) AS missing,
       sum(net)::DECIMAL(22, 2) AS known_payable
FROM ledger_lines
WHERE date_from IS NOT NULL
GROUP BY date_from, account
HAVING missing <> ''
