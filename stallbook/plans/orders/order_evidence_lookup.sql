SELECT * FROM (
    SELECT srid, 'order' AS source, date, article_id, price_with_disc AS amount FROM mp_orders
    UNION ALL BY NAME
    SELECT srid, 'sale' AS source, date, article_id, price_with_disc AS amount, is_realization FROM mp_sales
    UNION ALL BY NAME
    SELECT srid, 'ledger' AS source, date_from AS date, nm_id AS article_id, ppvz_for_pay AS amount,
           rrd_id, supplier_oper_name, bonus_type_name, delivery_rub, penalty
    FROM daily_ledger
)
WHERE srid IN (SELECT srid FROM daily_ledger WHERE penalty > 0 AND srid <> '')
