-- uses: ledger_versions
SELECT page_id, position, field, account, load_date, realizationreport_id, rrd_id, srid,
       lag(amount) OVER versions AS old_amount, amount AS new_amount
FROM ledger_versions UNPIVOT INCLUDE NULLS (amount FOR field IN (ppvz_for_pay, delivery_rub, penalty, deduction))
WINDOW versions AS (PARTITION BY realizationreport_id, rrd_id, srid, field ORDER BY page_id, position)
QUALIFY row_number() OVER versions > 1 AND old_amount IS DISTINCT FROM new_amount
