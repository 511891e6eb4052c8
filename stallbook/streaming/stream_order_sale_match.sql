SELECT DISTINCT srid, o.date AS order_date, s.date AS sale_date, (s.date - o.date)::INTEGER AS lag_days
FROM mp_orders o JOIN mp_sales s USING (srid)
WHERE srid <> '' AND is_realization AND s.date BETWEEN o.date AND o.date + 30
