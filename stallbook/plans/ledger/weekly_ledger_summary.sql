-- uses: ledger_lines
WITH weeks AS (
    SELECT date_trunc('week', date_from)::DATE AS week_start, account,
           sum(sale_pay) AS sales_pay, sum(return_pay) AS returns_pay,
           sum(COLUMNS(['delivery_rub', 'penalty', 'deduction', 'storage_fee', 'acceptance'])), sum(loan) AS credit
    FROM ledger_lines WHERE date_from IS NOT NULL GROUP BY 1, 2
)
SELECT week_start, account, coalesce(COLUMNS(* EXCLUDE (week_start, account)), 0)::DECIMAL(22, 2)
FROM (SELECT *, sales_pay - returns_pay - delivery_rub - penalty - deduction AS total_payable FROM weeks)
