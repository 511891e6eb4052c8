-- uses: flat_funnel
WITH fetches AS (
    SELECT nm_id, date, load_date, coalesce(order_count, 0) AS orders, coalesce(orders_sum, 0) AS ordered,
           coalesce(buyout_sum, 0) AS bought
    FROM flat_funnel
    QUALIFY row_number() OVER (
        PARTITION BY nm_id, date, load_date
        ORDER BY orders_sum DESC NULLS LAST, open_count DESC NULLS LAST, record_id) = 1
)
SELECT (n.load_date - n.date)::INTEGER AS age_days, count(*) AS refetch_count,
       count(*) FILTER (n.orders <> o.orders OR n.ordered <> o.ordered) AS changed_count,
       sum(n.ordered - o.ordered)::BIGINT AS orders_sum_change,
       sum(abs(n.ordered - o.ordered))::BIGINT AS orders_sum_abs_change,
       sum(n.bought - o.bought)::BIGINT AS buyout_sum_change
FROM fetches n ASOF JOIN fetches o ON n.nm_id = o.nm_id AND n.date = o.date AND n.load_date > o.load_date
GROUP BY 1
