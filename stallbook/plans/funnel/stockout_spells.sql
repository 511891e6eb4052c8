-- uses: current_funnel
WITH days AS (
    SELECT *, coalesce(stocks_wb = 0 AND stocks_mp = 0, false) AS dry FROM current_funnel
), spells AS (
    SELECT nm_id, min(date) AS first_day, max(date) AS last_day, count(*) AS day_count,
           coalesce(sum(open_count), 0)::BIGINT AS views
    FROM (SELECT *, date - (row_number() OVER (PARTITION BY nm_id ORDER BY date))::INTEGER AS run FROM days WHERE dry)
    GROUP BY nm_id, run
)
SELECT *, day_count * (
    SELECT avg(order_count) FROM days d
    WHERE d.nm_id = s.nm_id AND NOT d.dry AND d.date BETWEEN s.first_day - 7 AND s.first_day - 1) AS lost_orders
FROM spells s
