-- uses: sheet_products, stream_vat_rates
SELECT row_no, article, product_name, price, purchase_cost, vat_rate::VARCHAR AS vat, note
FROM sheet_products LEFT JOIN stream_vat_rates USING (nm_id)
