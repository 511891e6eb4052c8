-- uses: product_mart_build
-- The mart of all rows gives accounts, prices, rates and ads; trade is counted again as each close knew it.
WITH days AS (
    SELECT *, if(date < DATE '2025-12-29', DATE '2025-12-30', DATE '2026-01-28') AS as_of
    FROM product_mart_build WHERE account <> '0' AND date BETWEEN DATE '2025-12-01' AND DATE '2026-01-27'
), trade AS (
    SELECT article_id, date, loaded_at, price_with_disc, false AS is_sale FROM mp_orders
    UNION ALL
    SELECT article_id, date, loaded_at, price_with_disc, true FROM mp_sales WHERE is_realization
), known AS (
    SELECT d.article_id, d.date, account, as_of, adv_spend, bonuses, purchase_price, rate,
           count(*) FILTER (NOT is_sale) AS orders, coalesce(sum(price_with_disc) FILTER (NOT is_sale), 0) AS ordered,
           count(*) FILTER (is_sale) AS sales, coalesce(sum(price_with_disc) FILTER (is_sale), 0) AS sold
    FROM days d LEFT JOIN trade t ON t.article_id = d.article_id AND t.date = d.date AND loaded_at < as_of
    GROUP BY ALL
), sums AS (
    SELECT account, date, sum(ordered) AS orders_sum, sum(sold) AS sales_sum,
           sum(round(ordered * (94 - rate) * 0.01 - orders * purchase_price, 2)) AS profit_by_ind_cond_orders,
           sum(round(sold * (94 - rate) * 0.01 - sales * purchase_price, 2)) AS profit_by_ind_cond_sales,
           sum(sales) AS sales_count, sum(orders) AS order_count,
           sum(k.adv_spend)::DECIMAL(24, 4) AS adv_spend, sum(k.bonuses)::DECIMAL(24, 4) AS bonuses,
           profit_by_ind_cond_sales - sum(k.adv_spend)::DECIMAL(24, 4) AS profit_cond_sales_minus_adv_spend,
           sum(orders * purchase_price) AS cost_price_orders, sum(sales * purchase_price) AS cost_price_sales,
           count(*) FILTER (orders + sales > 0 AND rate + purchase_price IS NULL) AS unpriced_rows, as_of
    FROM known k
    WHERE orders + sales > 0 OR EXISTS (
        FROM advert_spend c JOIN advert_stat s ON campaign_id = advert_id AND s.date = c.date
        WHERE s.article_id = k.article_id AND s.date = k.date)
    GROUP BY account, date, as_of
)
SELECT row_number() OVER (ORDER BY date, account) AS row_no, account, date,
       coalesce(round(COLUMNS(* EXCLUDE (account, date, as_of))), 0)::BIGINT, as_of
FROM sums
