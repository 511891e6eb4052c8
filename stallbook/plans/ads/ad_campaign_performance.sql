WITH shown AS (
    SELECT campaign_id AS advert_id, date_trunc('week', date)::DATE AS week_start, sum(v) AS v, sum(c) AS c
    FROM (SELECT campaign_id, date, article_id, max(view_count) AS v, max(click_count) AS c
          FROM advert_stat GROUP BY ALL)
    GROUP BY 1, 2
), charged AS (
    SELECT advert_id, date_trunc('week', date)::DATE AS week_start, sum(upd_sum) AS paid FROM advert_spend GROUP BY ALL
)
SELECT advert_id, week_start, coalesce(v, 0)::BIGINT AS views, coalesce(c, 0)::BIGINT AS clicks,
       coalesce(paid, 0)::DECIMAL(22, 2) AS spend, clicks / nullif(views, 0) AS click_rate,
       round((spend / nullif(clicks, 0))::DECIMAL(30, 9), 2)::DECIMAL(22, 2) AS cost_per_click
FROM shown FULL JOIN charged USING (advert_id, week_start)
WHERE advert_id IS NOT NULL AND week_start IS NOT NULL
