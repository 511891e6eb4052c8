WITH entries AS (
    SELECT upload_no, subject_name, date_from, fbo_individual_conditions AS fbo, fbs_individual_conditions AS fbs
    FROM rate_sheet WHERE date_from IS NOT NULL AND length(subject_name) BETWEEN 1 AND 255
    QUALIFY row_no = max(row_no) OVER (PARTITION BY upload_no, subject_name, date_from)
), covered AS (
    SELECT e.*, price_with_disc,
           (SELECT max(date_from) FROM entries x
            WHERE x.subject_name = e.subject_name AND x.date_from <= o.date AND x.upload_no <= e.upload_no) AS in_force,
           (SELECT first(fbs ORDER BY date_from DESC, upload_no DESC) FROM entries x
            WHERE x.subject_name = e.subject_name AND x.date_from <= o.date AND x.upload_no < e.upload_no) AS old_rate
    FROM entries e JOIN articles a USING (subject_name) JOIN mp_orders o ON article_id = nm_id
), repriced AS (
    SELECT upload_no, subject_name, date_from, count(*) AS orders, sum(price_with_disc) AS amount
    FROM covered WHERE in_force = date_from AND old_rate IS DISTINCT FROM fbs GROUP BY ALL
)
SELECT upload_no, subject_name, date_from, fbo AS fbo_individual_conditions, fbs AS fbs_individual_conditions,
       CASE WHEN lag(upload_no) OVER uploads IS NULL THEN 'new'
            WHEN lag(fbo) OVER uploads IS DISTINCT FROM fbo OR lag(fbs) OVER uploads IS DISTINCT FROM fbs THEN 'changed'
            ELSE 'same' END AS action,
       coalesce(orders, 0) AS repriced_orders, coalesce(amount, 0) AS repriced_sum
FROM entries LEFT JOIN repriced USING (upload_no, subject_name, date_from)
WINDOW uploads AS (PARTITION BY subject_name, date_from ORDER BY upload_no)
