WITH ordered AS (
    SELECT srid, min(date) AS day, min(article_id) AS nm_id
    FROM mp_orders WHERE srid <> '' AND date IS NOT NULL GROUP BY srid
), sold AS (
    SELECT srid, min(date) FILTER (is_realization) AS sale_date, bool_or(NOT is_realization) AS came_back
    FROM mp_sales GROUP BY srid
)
SELECT upper(account) AS account, date_trunc('week', day)::DATE AS week_start, count(*) AS order_count,
       count(*) FILTER (sale_date <= day + 3) AS bought_3d, count(*) FILTER (sale_date <= day + 7) AS bought_7d,
       count(*) FILTER (sale_date <= day + 14) AS bought_14d, count(sale_date) AS bought,
       count(sale_date) FILTER (came_back) AS returned
FROM ordered LEFT JOIN sold USING (srid) LEFT JOIN articles USING (nm_id)
GROUP BY 1, 2
