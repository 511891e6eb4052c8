-- uses: daily_costs, rate_versions
WITH lines AS (
    SELECT o.*, nm_id, account, highest, rate
    FROM (SELECT * FROM mp_orders WHERE date IS NOT NULL) o
    LEFT JOIN articles a ON nm_id = article_id
    LEFT JOIN daily_costs c ON c.local_vendor_code = a.local_vendor_code AND c.date = o.date
    ASOF LEFT JOIN rate_versions r ON r.subject_name = a.subject_name AND o.date >= r.date_from
), gaps AS (
    SELECT 'article' AS gap, * FROM lines WHERE nm_id IS NULL
    UNION ALL SELECT 'account', * FROM lines WHERE nm_id IS NOT NULL AND account IS NULL
    UNION ALL SELECT 'cost', * FROM lines WHERE nm_id IS NOT NULL AND highest IS NULL
    UNION ALL SELECT 'rate', * FROM lines WHERE nm_id IS NOT NULL AND rate IS NULL
)
SELECT gap, article_id, count(*) AS order_rows, coalesce(sum(price_with_disc), 0)::DECIMAL(22, 2) AS orders_sum,
       min(date) AS first_date, max(date) AS last_date
FROM gaps
GROUP BY ALL
