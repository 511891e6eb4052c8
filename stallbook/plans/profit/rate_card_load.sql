-- uses: rate_versions
SELECT subject_name, fbo_individual_conditions, fbs_individual_conditions, date_from, DATE '2100-12-31' AS date_to
FROM rate_versions
WHERE length(subject_name) <= 255
