-- uses: ledger_lines
SELECT (3 - grouping(account) - grouping(month_start) - grouping(supplier_oper_name))::INTEGER AS depth,
       account, month_start, supplier_oper_name, count(*) AS line_count,
       count(DISTINCT nullif(srid, '')) AS order_count,
       coalesce(sum(sign * ppvz_for_pay), 0)::DECIMAL(22, 2) AS proceeds,
       coalesce(sum(list_sum([delivery_rub, penalty, deduction, storage_fee, acceptance])), 0)::DECIMAL(22, 2)
           AS charges
FROM ledger_lines
GROUP BY ROLLUP (account, month_start, supplier_oper_name)
