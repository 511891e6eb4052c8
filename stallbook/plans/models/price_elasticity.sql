WITH days AS (
    SELECT article_id, subject_name, ln(max(price_with_disc)) AS x, ln(count(*)) AS y
    FROM mp_orders JOIN articles ON nm_id = article_id
    WHERE date IS NOT NULL AND price_with_disc > 0 AND subject_name IS NOT NULL
    GROUP BY article_id, subject_name, date
), centred AS (
    SELECT article_id, subject_name, x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy
    FROM days
    WINDOW product AS (PARTITION BY article_id)
    QUALIFY count(DISTINCT x) OVER product >= 2
)
SELECT subject_name, count(DISTINCT article_id) AS product_count, count(*) AS observation_count,
       sum(dx * dy) / sum(dx * dx) AS elasticity
FROM centred
GROUP BY subject_name
