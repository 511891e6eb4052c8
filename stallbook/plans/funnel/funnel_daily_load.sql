-- uses: flat_funnel
SELECT * EXCLUDE (record_id, load_date)
FROM flat_funnel
WHERE load_date <= DATE '2026-01-28' AND date BETWEEN DATE '2025-12-31' AND DATE '2026-01-27'
QUALIFY row_number() OVER (
        PARTITION BY nm_id, date
        ORDER BY load_date DESC, orders_sum DESC NULLS LAST, open_count DESC NULLS LAST, record_id) = 1
    AND greatest(length(account), length(vendor_code), length(title), length(subject_name), length(brand_name)) <= 255
