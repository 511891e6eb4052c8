-- uses: rate_versions
WITH sales AS (
    SELECT *, coalesce(order_dt::DATE, date_from) AS order_date FROM daily_ledger WHERE doc_type_name = 'Продажа'
)
SELECT rrd_id, account, srid, nm_id, s.subject_name, order_date, commission_percent, rate AS agreed_percent,
       round(retail_amount::DECIMAL(22, 2) * (commission_percent - rate) * 0.01, 2)::DECIMAL(22, 2) AS overcharge
FROM sales s ASOF JOIN rate_versions r ON r.subject_name = s.subject_name AND order_date >= r.date_from
WHERE commission_percent > rate
