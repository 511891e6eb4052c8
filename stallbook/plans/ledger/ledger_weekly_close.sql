-- uses: weekly_ledger_lines
WITH lines AS (
    SELECT *, coalesce(regexp_matches(lower(bonus_type_name), 'заём|займ|кредит'), false) AS is_loan
    FROM weekly_ledger_lines
), weeks AS (
    SELECT date_trunc('week', date_from)::DATE AS date_from, account,
           sum(if(doc_type_name = 'Продажа', ppvz_for_pay, 0)) AS sales_pay,
           sum(if(doc_type_name = 'Возврат', ppvz_for_pay, 0)) AS returns_pay,
           sum(COLUMNS(['delivery_rub', 'penalty', 'deduction', 'storage_fee', 'acceptance'])),
           sum(if(is_loan, l.deduction, 0)) AS credit
    FROM lines l WHERE l.date_from IS NOT NULL GROUP BY 1, 2
), summaries AS (
    SELECT 'penalties' AS summary, date_from, account, nm_id, bonus_type_name, count(*) AS line_count,
           sum(l.penalty) AS penalty
    FROM lines l WHERE l.penalty <> 0 GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'deductions' AS summary, date_from, account, bonus_type_name, is_loan, count(*) AS line_count,
           sum(l.deduction) AS deduction
    FROM lines l WHERE l.deduction <> 0 GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'weekly' AS summary, date_from, account, coalesce(COLUMNS(* EXCLUDE (date_from, account)), 0)
    FROM (SELECT *, sales_pay - returns_pay - delivery_rub - penalty - deduction AS total_payable FROM weeks)
)
SELECT summary, date_from, account, nm_id, bonus_type_name, is_loan, line_count,
       sales_pay::DECIMAL(22, 2) AS sales_pay, returns_pay::DECIMAL(22, 2) AS returns_pay,
       delivery_rub::DECIMAL(22, 2) AS delivery_rub,
       COLUMNS(['penalty', 'deduction', 'storage_fee', 'acceptance', 'credit', 'total_payable'])::DECIMAL(22, 2)
FROM summaries
