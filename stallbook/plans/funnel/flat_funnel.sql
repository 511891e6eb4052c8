-- Daily funnel records that name a product and a day, under their flat names.
SELECT record_id, load_date, account, nm_id,
       product.vendorCode AS vendor_code, product.title AS title, product.subjectId AS subject_id,
       product.subjectName AS subject_name, product.brandName AS brand_name,
       product.productRating AS product_rating, product.feedbackRating AS feedback_rating,
       product.stocks.wb AS stocks_wb, product.stocks.mp AS stocks_mp, product.stocks.balanceSum AS balance_sum,
       s.openCount AS open_count, s.cartCount AS cart_count, s.orderCount AS order_count, s.orderSum AS orders_sum,
       s.buyoutCount AS buyout_count, s.buyoutSum AS buyout_sum,
       s.cancelCount AS cancel_count, s.cancelSum AS cancel_sum,
       s.avgPrice AS avg_price, s.avgOrdersCountPerDay AS avg_orders_count_per_day,
       s.shareOrderPercent AS share_order_percent, s.addToWishlist AS add_to_wish_list,
       1440 * coalesce(s.timeToReady.days, 0) + 60 * coalesce(s.timeToReady.hours, 0)
           + coalesce(s.timeToReady.mins, 0) AS time_to_ready,
       s.localizationPercent AS localization_percent,
       s.period."end" AS date, strftime(s.period."end", '%m-%Y') AS month,
       nullif(regexp_extract(product.vendorCode, 'wild[0-9]+'), '') AS wild
FROM (SELECT *, statistic.selected AS s FROM funnel_records)
WHERE nm_id IS NOT NULL AND s.period."end" IS NOT NULL
