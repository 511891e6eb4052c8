-- uses: campaign_records
SELECT advert_id, nm_id, type, account
FROM campaign_records
WHERE feed = 'campaigns_unified' AND advert_id IS NOT NULL AND status IN (7, 8, 9, 11)
QUALIFY row_number() OVER (PARTITION BY advert_id ORDER BY page_id, position) = 1
