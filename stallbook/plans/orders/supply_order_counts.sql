-- uses: supply_orders
SELECT account, count(*) AS record_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT supply_id) AS supply_count
FROM supply_orders
GROUP BY account
