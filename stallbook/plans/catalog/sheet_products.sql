-- Sheet rows with the product id that their article cell holds.
SELECT *, CASE WHEN regexp_full_match(article, ' *[0-9]+ *') THEN try_cast(trim(article) AS BIGINT) END AS nm_id
FROM unit_sheet
