-- uses: flat_funnel
SELECT * FROM flat_funnel
QUALIFY row_number() OVER (
    PARTITION BY nm_id, date
    ORDER BY load_date DESC, orders_sum DESC NULLS LAST, open_count DESC NULLS LAST, record_id) = 1
