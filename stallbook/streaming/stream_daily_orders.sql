WITH latest AS (
    SELECT * FROM mp_orders WHERE srid <> ''
    QUALIFY row_number() OVER (
        PARTITION BY srid
        ORDER BY loaded_at DESC, date DESC NULLS LAST, price_with_disc DESC NULLS LAST, article_id DESC NULLS LAST) = 1
)
SELECT article_id, date, count(*) AS order_count, coalesce(sum(price_with_disc), 0)::DECIMAL(22, 2) AS orders_sum
FROM latest
GROUP BY ALL
