-- uses: campaign_records
WITH active AS (
    SELECT DISTINCT account, advert_id FROM campaign_records
    WHERE load_date = DATE '2026-01-28' AND advert_id IS NOT NULL AND status IN (9, 11)
)
SELECT account, batch_no, count(*)::INTEGER AS id_count, string_agg(advert_id, ',' ORDER BY advert_id) AS ids
FROM (SELECT *, (row_number() OVER (PARTITION BY account ORDER BY advert_id) - 1) // 100 AS batch_no FROM active)
GROUP BY ALL
