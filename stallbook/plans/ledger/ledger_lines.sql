-- Daily ledger lines with the terms that the reports add up.
SELECT *,
       date_trunc('month', date_from)::DATE AS month_start,
       CASE doc_type_name WHEN 'Продажа' THEN 1 WHEN 'Возврат' THEN -1 ELSE 0 END AS sign,
       coalesce(regexp_matches(lower(bonus_type_name), 'заём|займ|кредит'), false) AS is_loan,
       CASE WHEN sign = 1 THEN ppvz_for_pay ELSE 0 END AS sale_pay,
       CASE WHEN sign = -1 THEN ppvz_for_pay ELSE 0 END AS return_pay,
       CASE WHEN is_loan THEN deduction ELSE 0 END AS loan,
       sign * coalesce(ppvz_for_pay, 0) - coalesce(delivery_rub, 0) - coalesce(penalty, 0) - coalesce(deduction, 0)
           AS net
FROM daily_ledger
