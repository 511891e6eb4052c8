-- uses: ledger_lines
SELECT date_from, account, bonus_type_name, is_loan, count(*) AS line_count,
       sum(l.deduction)::DECIMAL(22, 2) AS deduction
FROM ledger_lines l
WHERE l.deduction <> 0
GROUP BY ALL
