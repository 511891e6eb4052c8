SELECT *, fbs_individual_conditions AS rate
FROM rate_sheet
WHERE subject_name IS NOT NULL AND date_from IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY subject_name, date_from)
