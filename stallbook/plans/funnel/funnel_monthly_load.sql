-- uses: monthly_records
SELECT * EXCLUDE (page_id, position, load_date, first_day)
FROM monthly_records
WHERE load_date <= DATE '2026-01-28' AND nm_id IS NOT NULL
  AND date >= date_trunc('month', load_date) - INTERVAL 12 MONTH AND date < load_date
QUALIFY row_number() OVER (PARTITION BY nm_id, date, account ORDER BY page_id DESC, position DESC) = 1
    AND greatest(length(account), length(vendor_code), length(title), length(subject_name), length(brand_name)) <= 255
