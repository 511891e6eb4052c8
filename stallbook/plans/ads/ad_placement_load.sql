-- uses: page_records
WITH records AS (
    SELECT *, period_start AS date,
           CASE WHEN json_type(record -> 'advertId') LIKE '%BIGINT' THEN try_cast(record -> 'advertId' AS BIGINT) END
               AS advert_id,
           coalesce(try_cast((record -> 'sum')::VARCHAR AS DOUBLE), 0) AS day_spend
    FROM page_records
    WHERE feed = 'ad_stats' AND period_start IS NOT NULL AND load_date <= DATE '2026-01-28' AND advert_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY advert_id, period_start ORDER BY page_id DESC, position DESC) = 1
), apps AS (
    SELECT advert_id, date, unnest(json_extract(record, '$.days[*].apps[*]')) AS app FROM records
), entries AS (
    SELECT advert_id, date,
           list_transform([app -> 'appType', product -> 'nmId', product -> 'views'],
                          lambda v: CASE WHEN json_type(v) LIKE '%BIGINT' THEN try_cast(v AS BIGINT) END) AS ints
    FROM (SELECT *, unnest(json_extract(app, '$.nms[*]')) AS product FROM apps)
), placements AS (
    SELECT advert_id, date, try_cast(ints[1] AS INTEGER) AS app_type, ints[2] AS nm_id, account,
           sum(greatest(ints[3], 0))::BIGINT AS view_count, day_spend
    FROM records LEFT JOIN entries USING (advert_id, date)
    GROUP BY ALL
)
SELECT * EXCLUDE (day_spend),
       day_spend * if(sum(view_count) OVER day > 0, view_count / sum(view_count) OVER day, 1 / count(*) OVER day)
           AS spend
FROM placements
WINDOW day AS (PARTITION BY advert_id, date)
