-- uses: sales_with_order_date
SELECT * FROM sales_with_order_date
