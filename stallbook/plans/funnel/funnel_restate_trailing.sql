-- uses: flat_funnel
SELECT nm_id, date, account, open_count, order_count, orders_sum, buyout_count, buyout_sum, record_id, load_date,
       count(DISTINCT load_date) OVER (PARTITION BY nm_id, date) AS load_count
FROM flat_funnel
WHERE date BETWEEN load_date - 28 AND load_date - 1
QUALIFY row_number() OVER (
    PARTITION BY nm_id, date
    ORDER BY load_date DESC, orders_sum DESC NULLS LAST, open_count DESC NULLS LAST, record_id) = 1
