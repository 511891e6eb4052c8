-- uses: daily_costs, ad_spend_split_by_campaign
-- The sales and ad figures of the category-rate model per assigned account and day.
WITH mart AS (
    SELECT article_id, date, sum(net_profit) AS net_profit FROM product_days GROUP BY ALL
), sold AS (
    SELECT upper(account) AS account, date, sum(price_with_disc) AS sum_sales,
           sum(is_realization::INTEGER)::BIGINT AS buyouts, round(avg(price_with_disc)::DECIMAL(30, 8)) AS price,
           avg(mean) AS cost, avg(net_profit) AS net_profit
    FROM mp_sales
    JOIN articles ON nm_id = article_id
    LEFT JOIN daily_costs USING (local_vendor_code, date)
    LEFT JOIN mart USING (article_id, date)
    GROUP BY 1, 2
)
SELECT account, date, sum_sales, buyouts, round((0.68 * price - cost)::DECIMAL(30, 8))::BIGINT * buyouts
           AS sales_profit,
       cost * buyouts AS purchase_sales_price, net_profit * buyouts AS non_cond_profit, adv_spend, bonuses
FROM sold FULL JOIN ad_spend_split_by_campaign USING (account, date)
WHERE account <> '0'
