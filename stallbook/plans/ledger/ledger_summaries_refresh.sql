-- uses: penalties_summary, deductions_summary, weekly_ledger_summary
SELECT 'penalties' AS summary, count(*) AS row_count, coalesce(sum(penalty), 0)::DECIMAL(22, 2) AS amount
FROM penalties_summary
UNION ALL SELECT 'deductions', count(*), coalesce(sum(deduction), 0)::DECIMAL(22, 2) FROM deductions_summary
UNION ALL SELECT 'weekly', count(*), coalesce(sum(sales_pay), 0)::DECIMAL(22, 2) FROM weekly_ledger_summary
