-- The settlement pages that the weekly load takes. `items` is null unless the page is good.
WITH pages AS (
    SELECT *, false AS resent FROM api_pages UNION ALL SELECT *, true FROM ledger_resends
), listed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc,
           CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') END AS found
    FROM pages
    WHERE feed = 'ledger' AND load_date <= DATE '2026-01-28' AND coalesce(load_date - period_end < 14, true)
)
SELECT page_id, resent, account,
       CASE WHEN len(list_filter(found, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0 THEN found END
           AS items
FROM listed
