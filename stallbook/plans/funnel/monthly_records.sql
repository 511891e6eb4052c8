-- uses: page_records
-- Records of the monthly feed under their flat names. A JSON value cast to text keeps its quotes, which
-- is what tells text from numbers here.
WITH sent AS (
    SELECT page_id, position, load_date, account,
           record -> 'product' AS p, record -> '$.statistic.selected' AS s
    FROM page_records WHERE feed = 'funnel_month'
), typed AS (
    SELECT page_id, position, load_date, account,
           list_transform(
               [p -> 'vendorCode', p -> 'title', p -> 'subjectName', p -> 'brandName',
                s -> '$.period.start', s -> '$.period.end'],
               lambda v: CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END) AS texts,
           list_transform(
               [p -> 'nmId', p -> 'subjectId', p -> '$.stocks.wb', p -> '$.stocks.mp', p -> '$.stocks.balanceSum',
                s -> 'openCount', s -> 'cartCount', s -> 'orderCount', s -> 'orderSum', s -> 'buyoutCount',
                s -> 'buyoutSum', s -> 'cancelCount', s -> 'cancelSum', s -> 'addToWishlist',
                s -> '$.timeToReady.days', s -> '$.timeToReady.hours', s -> '$.timeToReady.mins'],
               lambda v: CASE WHEN regexp_full_match(v::VARCHAR, '-?[0-9]+') THEN try_cast(v AS BIGINT) END) AS ints,
           list_transform(
               [p -> 'productRating', p -> 'feedbackRating', s -> 'avgPrice', s -> 'avgOrdersCountPerDay',
                s -> 'shareOrderPercent', s -> 'localizationPercent'],
               lambda v: round(try_cast(v::VARCHAR AS DECIMAL(38, 12)), 2)) AS numbers
    FROM sent
)
SELECT page_id, position, load_date, try_cast(texts[5] AS DATE) AS first_day,
       account, ints[1] AS nm_id, texts[1] AS vendor_code, texts[2] AS title, ints[2] AS subject_id,
       texts[3] AS subject_name, texts[4] AS brand_name,
       try_cast(numbers[1] AS DECIMAL(5, 2)) AS product_rating,
       try_cast(numbers[2] AS DECIMAL(5, 2)) AS feedback_rating,
       ints[3] AS stocks_wb, ints[4] AS stocks_mp, ints[5] AS balance_sum,
       ints[6] AS open_count, ints[7] AS cart_count, ints[8] AS order_count, ints[9] AS orders_sum,
       ints[10] AS buyout_count, ints[11] AS buyout_sum, ints[12] AS cancel_count, ints[13] AS cancel_sum,
       try_cast(numbers[3] AS DECIMAL(12, 2)) AS avg_price,
       try_cast(numbers[4] AS DECIMAL(10, 2)) AS avg_orders_count_per_day,
       try_cast(numbers[5] AS DECIMAL(10, 2)) AS share_order_percent, ints[14] AS add_to_wish_list,
       1440 * coalesce(ints[15], 0) + 60 * coalesce(ints[16], 0) + coalesce(ints[17], 0) AS time_to_ready,
       try_cast(numbers[6] AS DECIMAL(10, 2)) AS localization_percent,
       try_cast(texts[6] AS DATE) AS date, strftime(try_cast(texts[6] AS DATE), '%m-%Y') AS month,
       nullif(regexp_extract(texts[1], 'wild[0-9]+'), '') AS wild
FROM typed
