-- uses: funnel_monthly_load
SELECT nm_id, coalesce(brand_name, '0') AS brand_name, coalesce(title, '0') AS title, date,
       coalesce(COLUMNS('^(open|cart|orders?|buyout|cancel)_(count|sum)$|^avg_|^add_to_wish_list$'), 0),
       coalesce(localization_percent, 0) AS localization_percent, time_to_ready,
       coalesce(stocks_mp, 0) AS stocks_mp, coalesce(stocks_wb, 0) AS stocks_wb,
       coalesce(wild, '0') AS wild, account, month
FROM funnel_monthly_load
WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-01-27'
