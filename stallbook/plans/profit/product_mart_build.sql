-- uses: daily_costs, rate_versions
WITH shown AS (
    SELECT *, count(*) OVER (PARTITION BY advert_id, date) AS products
    FROM (SELECT DISTINCT campaign_id AS advert_id, date, article_id FROM advert_stat WHERE article_id IS NOT NULL)
), facts AS (
    SELECT article_id, date, 'order' AS kind, price_with_disc AS price FROM mp_orders
    UNION ALL BY NAME
    SELECT article_id, date, 'sale' AS kind, price_with_disc AS price FROM mp_sales WHERE is_realization
    UNION ALL BY NAME
    SELECT article_id, date, payment_type IN ('Бонусы', 'Кэшбэк') AS is_bonus, upd_sum::DOUBLE / products AS share
    FROM advert_spend JOIN shown USING (advert_id, date)
), days AS (
    SELECT article_id, date,
           count(*) FILTER (kind = 'order') AS orders_count,
           coalesce(sum(price) FILTER (kind = 'order'), 0)::DECIMAL(22, 2) AS orders_sum_rub,
           count(*) FILTER (kind = 'sale') AS sales_count,
           coalesce(sum(price) FILTER (kind = 'sale'), 0)::DECIMAL(22, 2) AS sales_sum,
           coalesce(sum(share) FILTER (NOT is_bonus), 0) AS adv_spend,
           coalesce(sum(share) FILTER (is_bonus), 0) AS bonuses
    FROM facts WHERE article_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT d.article_id, d.date, coalesce(upper(a.account), '0') AS account, d.* EXCLUDE (article_id, date),
       highest AS purchase_price, rate,
       round(orders_sum_rub * (94 - rate) * 0.01 - orders_count * highest, 2) AS profit_by_cond_orders,
       round(sales_sum * (94 - rate) * 0.01 - sales_count * highest, 2) AS profit_by_cond_sales
FROM days d
LEFT JOIN articles a ON nm_id = article_id
LEFT JOIN daily_costs c ON c.local_vendor_code = a.local_vendor_code AND c.date = d.date
LEFT JOIN rate_versions r ON r.subject_name = a.subject_name AND r.date_from <= d.date
QUALIFY row_number() OVER (PARTITION BY d.article_id, d.date ORDER BY r.date_from DESC) = 1
