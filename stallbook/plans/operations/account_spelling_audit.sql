WITH uses (table_name, spelling) AS (
    SELECT 'advert_stat', account FROM advert_stat
    UNION ALL SELECT 'api_pages', account FROM api_pages
    UNION ALL SELECT 'articles', account FROM articles
    UNION ALL SELECT 'daily_ledger', account FROM daily_ledger
    UNION ALL SELECT 'funnel_records', account FROM funnel_records
    UNION ALL SELECT 'product_days', account FROM product_days
), commonest AS (
    SELECT spelling AS account FROM uses GROUP BY spelling
    QUALIFY row_number() OVER (PARTITION BY upper(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling) = 1
)
SELECT account, table_name, spelling, count(*) AS row_count,
       CASE WHEN table_name = 'product_days' THEN true
            WHEN table_name IN ('api_pages', 'daily_ledger') THEN false
            ELSE upper(spelling) <> upper(account) END AS splits_profit
FROM uses JOIN commonest ON upper(trim(spelling, ' ')) = upper(trim(account, ' '))
WHERE spelling <> account
GROUP BY ALL
