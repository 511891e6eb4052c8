WITH running AS (
    SELECT advert_id, date, upd_time AS crossed_at,
           (sum(upd_sum) OVER (PARTITION BY advert_id, date ORDER BY upd_time))::DECIMAL(22, 2) AS spend_at_crossing,
           (sum(upd_sum) OVER (PARTITION BY advert_id, date))::DECIMAL(22, 2) AS day_spend
    FROM advert_spend
    WHERE COLUMNS(*) IS NOT NULL AND payment_type NOT IN ('Бонусы', 'Кэшбэк')
)
SELECT * FROM running
WHERE spend_at_crossing > 100
QUALIFY row_number() OVER (PARTITION BY advert_id, date ORDER BY crossed_at) = 1
