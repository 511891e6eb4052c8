WITH shown AS (
    SELECT *, count(*) OVER (PARTITION BY advert_id, date) AS products
    FROM (SELECT DISTINCT campaign_id AS advert_id, date, article_id FROM advert_stat WHERE article_id IS NOT NULL)
), spend AS (
    SELECT article_id, date_trunc('month', date)::DATE AS month_start,
           fsum(coalesce(upd_sum, 0) / coalesce(products, 1)) AS ad_spend
    FROM advert_spend LEFT JOIN shown USING (advert_id, date) WHERE date IS NOT NULL GROUP BY ALL
), revenue AS (
    SELECT article_id, date_trunc('month', date)::DATE AS month_start, sum(price_with_disc) AS ordered
    FROM mp_orders GROUP BY ALL
)
SELECT article_id, month_start, ad_spend, coalesce(ordered, 0)::DECIMAL(22, 2) AS orders_sum,
       CASE WHEN ordered > 0 THEN ad_spend / ordered END AS ad_share
FROM spend LEFT JOIN revenue USING (article_id, month_start)
