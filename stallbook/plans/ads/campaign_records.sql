-- uses: page_records
-- The records of both campaign lists.
WITH typed AS (
    SELECT *, list_transform(
        [record -> if(feed = 'campaigns_manual', 'id', 'advertId'),
         record -> 'status', record -> 'type', record -> 'nmId'],
        lambda v: CASE WHEN regexp_full_match(v::VARCHAR, '-?[0-9]+') THEN try_cast(v AS BIGINT) END) AS ints
    FROM page_records WHERE feed IN ('campaigns_unified', 'campaigns_manual')
)
SELECT page_id, position, feed, account, load_date, ints[1] AS advert_id, ints[2] AS status,
       try_cast(ints[3] AS INTEGER) AS type, ints[4] AS nm_id
FROM typed
