SELECT rrd_id, realizationreport_id, account, date_from, srid, nm_id, doc_type_name, retail_amount, cashback_discount
FROM daily_ledger
WHERE cashback_discount = (SELECT max(cashback_discount) FROM daily_ledger)
