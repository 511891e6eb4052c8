-- uses: ordered_product_days, rate_versions
SELECT article_id, date, account, price, date_from AS rate_from, rate, orders_count,
       round((price - price * (6 + rate) / 100 - cost)::DECIMAL(30, 8))::BIGINT AS unit_profit,
       unit_profit * orders_count AS order_profit
FROM ordered_product_days d ASOF LEFT JOIN rate_versions r ON r.subject_name = d.subject_name AND date >= date_from
