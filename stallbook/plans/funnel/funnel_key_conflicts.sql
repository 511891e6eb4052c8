-- uses: flat_funnel
WITH records AS (
    SELECT load_date, nm_id, date, count(*) AS record_count FROM flat_funnel GROUP BY ALL
), versions AS (
    SELECT load_date, nm_id, date, count(*) AS version_count, count(DISTINCT account) AS account_count,
           coalesce(sum(orders_sum) - max(orders_sum), 0)::BIGINT AS dropped_orders_sum
    FROM (SELECT DISTINCT * EXCLUDE (record_id) FROM flat_funnel)
    GROUP BY ALL
)
SELECT * FROM records JOIN versions USING (load_date, nm_id, date) WHERE version_count >= 2
