-- uses: sheet_products
WITH typed AS (
    SELECT *,
           list_transform([price, purchase_cost], lambda cell:
               CASE WHEN regexp_full_match(cell, ' *-?[0-9]+([.,][0-9]+)? *')
                    THEN try_cast(replace(trim(cell), ',', '.') AS DECIMAL(12, 2)) END) AS amounts,
           CASE WHEN regexp_full_match(vat, ' *[0-9]+ *') THEN try_cast(trim(vat) AS INTEGER) END AS rate,
           len(list_filter([article, price, purchase_cost, vat], lambda cell: regexp_matches(cell, '[^ ]'))) AS filled
    FROM sheet_products
)
SELECT row_no, nm_id, nullif(product_name, '') AS product_name, amounts[1] AS price, amounts[2] AS purchase_cost,
       rate AS vat, nullif(note, '') AS note,
       (filled - list_count([nm_id, rate]) - list_count(amounts))::INTEGER AS bad_cells
FROM typed
