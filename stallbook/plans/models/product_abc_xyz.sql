WITH weeks AS (
    SELECT article_id, sum(price_with_disc) AS amount, count(*) AS units
    FROM mp_sales
    WHERE is_realization AND article_id IS NOT NULL AND price_with_disc > 0
      AND date BETWEEN DATE '2025-11-03' AND DATE '2026-01-25'
    GROUP BY article_id, date_trunc('week', date)
), products AS (
    SELECT article_id, sum(amount)::DECIMAL(22, 2) AS revenue,
           round(list_stddev_pop(list_resize(list(units), 12, 0)) / (sum(units) / 12), 12) AS variation
    FROM weeks GROUP BY article_id
), ranked AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, article_id) - revenue AS ahead, sum(revenue) OVER () AS total
    FROM products
)
SELECT article_id, revenue, ahead::DOUBLE / total AS share_before,
       CASE WHEN ahead < 0.8 * total THEN 'A' WHEN ahead < 0.95 * total THEN 'B' ELSE 'C' END AS abc,
       variation, CASE WHEN variation <= 0.25 THEN 'X' WHEN variation <= 0.5 THEN 'Y' ELSE 'Z' END AS xyz
FROM ranked
