-- uses: ad_charges
SELECT account, date, sum(cash)::DECIMAL(22, 2) AS adv_spend, sum(non_cash)::DECIMAL(22, 2) AS bonuses
FROM ad_charges
LEFT JOIN (SELECT DISTINCT campaign_id AS advert_id, upper(account) AS account FROM advert_stat) USING (advert_id)
GROUP BY ALL
