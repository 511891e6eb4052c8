-- uses: daily_costs
-- Each product and day with orders, with its mean price, cost and volumes.
WITH prices AS (
    SELECT article_id, date, round(avg(price_with_disc)::DECIMAL(30, 8))::BIGINT AS price
    FROM mp_orders WHERE date IS NOT NULL GROUP BY ALL
), volumes AS (
    SELECT article_id, date, avg(orders_count) AS orders_count, avg(orders_sum_rub) AS revenue
    FROM product_days GROUP BY ALL
)
SELECT article_id, date, upper(account) AS account, subject_name, price, mean AS cost, orders_count, revenue
FROM prices
LEFT JOIN volumes USING (article_id, date)
LEFT JOIN articles ON nm_id = article_id
LEFT JOIN daily_costs USING (local_vendor_code, date)
