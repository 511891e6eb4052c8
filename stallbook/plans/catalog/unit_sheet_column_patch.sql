-- uses: sheet_products
WITH figures AS (
    SELECT nm_id,
           (SELECT round(avg(price_with_disc)::DECIMAL(30, 8), 2) FROM mp_orders
            WHERE article_id = nm_id AND date = DATE '2026-01-27') AS mean_price,
           (SELECT max(purchase_price) FROM cost_price c
            WHERE c.local_vendor_code = a.local_vendor_code AND date = DATE '2026-01-27') AS cost
    FROM articles a
)
SELECT row_no, article, product_name,
       if(f.nm_id IS NULL, price, replace(mean_price::VARCHAR, '.', ',')) AS price,
       if(f.nm_id IS NULL, purchase_cost, replace(cost::VARCHAR, '.', ',')) AS purchase_cost, vat, note
FROM sheet_products s LEFT JOIN figures f ON f.nm_id = s.nm_id
