-- Every page of a known feed with its state, and with its records if it is good.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM api_pages
    WHERE feed IN ('ledger', 'funnel_month', 'cards', 'campaigns_unified', 'campaigns_manual', 'ad_stats',
                   'supply_orders')
), located AS (
    SELECT *, CASE feed WHEN 'funnel_month' THEN doc -> '$.data.products'
                        WHEN 'cards' THEN doc -> '$.cards'
                        WHEN 'campaigns_manual' THEN doc -> '$.adverts'
                        ELSE doc END AS found
    FROM parsed
), listed AS (
    SELECT *, CASE WHEN json_type(found) = 'ARRAY' THEN json_extract(found, '$[*]') END AS items FROM located
)
SELECT page_id, feed, account, load_date, period_start, period_end, items,
       CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN items IS NULL
              OR len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) > 0 THEN 'error'
            WHEN len(items) = 0 THEN 'empty'
            ELSE 'ok' END AS state
FROM listed
