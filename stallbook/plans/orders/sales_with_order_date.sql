WITH dated AS (
    SELECT srid, article_id, date, price_with_disc, is_realization::INTEGER AS buyout,
           (SELECT min(o.date) FROM mp_orders o WHERE o.srid = s.srid AND o.srid <> '') AS order_date
    FROM mp_sales s
)
SELECT *, (date - order_date)::INTEGER AS lag_days FROM dated
