-- uses: daily_costs
SELECT srid, article_id, s.date, a.local_vendor_code, CASE WHEN c.date = s.date THEN highest END AS same_day_cost,
       highest AS carried_cost, c.date AS cost_date
FROM mp_sales s
LEFT JOIN articles a ON nm_id = article_id
ASOF LEFT JOIN daily_costs c ON c.local_vendor_code = a.local_vendor_code AND s.date >= c.date
WHERE is_realization
