-- uses: funnel_daily_load, funnel_monthly_load, weekly_ledger_lines, campaign_registry, rate_card_load
-- Every row is classed on its own here, and `saved_rows` is the size of each load's result.
WITH classed AS (
    SELECT 'funnel_daily_load' AS job, date NOT BETWEEN DATE '2025-12-31' AND DATE '2026-01-27' AS skipped,
           nm_id IS NULL OR date IS NULL AS invalid,
           row_number() OVER (PARTITION BY nm_id, date ORDER BY load_date DESC, orders_sum DESC NULLS LAST,
                              open_count DESC NULLS LAST, record_id) AS place,
           [account, vendor_code, title, subject_name, brand_name] AS texts
    FROM flat_funnel WHERE load_date <= DATE '2026-01-28'
    UNION ALL
    SELECT 'funnel_daily_load', date NOT BETWEEN DATE '2025-12-31' AND DATE '2026-01-27', true, 1, []
    FROM (SELECT nm_id, load_date, statistic.selected.period."end" AS date FROM funnel_records)
    WHERE load_date <= DATE '2026-01-28' AND (nm_id IS NULL OR date IS NULL)
    UNION ALL
    SELECT 'funnel_monthly_load', skipped, nm_id IS NULL OR date IS NULL,
           row_number() OVER (PARTITION BY nm_id, date, account, skipped ORDER BY page_id DESC, position DESC),
           [account, vendor_code, title, subject_name, brand_name]
    FROM (SELECT *, date < date_trunc('month', load_date) - INTERVAL 12 MONTH OR date >= load_date AS skipped
          FROM monthly_records WHERE load_date <= DATE '2026-01-28')
    UNION ALL
    SELECT 'ledger_weekly_load', false, NOT is_storable,
           row_number() OVER (PARTITION BY realizationreport_id, rrd_id, srid, is_storable), []
    FROM due_ledger_records
    UNION ALL
    SELECT 'campaign_registry', skipped, advert_id IS NULL, row_number() OVER (PARTITION BY advert_id, skipped), []
    FROM (SELECT *, coalesce(status NOT IN (7, 8, 9, 11), true) AS skipped
          FROM campaign_records WHERE feed = 'campaigns_unified')
    UNION ALL
    SELECT 'rate_card_load', false, date_from IS NULL OR coalesce(length(subject_name) > 255, true),
           row_number() OVER (PARTITION BY subject_name, date_from), []
    FROM rate_sheet
), outcomes AS (
    SELECT job, CASE WHEN skipped THEN 'skipped' WHEN invalid THEN 'rejected' WHEN place > 1 THEN 'superseded'
                     WHEN list_max(list_transform(texts, lambda text: length(text))) > 255 THEN 'rejected'
                     ELSE 'saved' END AS outcome
    FROM classed
), bad AS (
    SELECT * FROM page_states WHERE state NOT IN ('ok', 'empty')
), loads AS (
    SELECT 'funnel_daily_load' AS job, 0 AS bad_pages, count(*) AS saved_rows FROM funnel_daily_load
    UNION ALL
    SELECT 'funnel_monthly_load',
           (SELECT count(*) FROM bad WHERE feed = 'funnel_month' AND load_date <= DATE '2026-01-28'), count(*)
    FROM funnel_monthly_load
    UNION ALL
    SELECT 'ledger_weekly_load', (SELECT count(*) FROM due_ledger_pages WHERE items IS NULL), count(*)
    FROM weekly_ledger_lines
    UNION ALL
    SELECT 'campaign_registry', (SELECT count(*) FROM bad WHERE feed = 'campaigns_unified'), count(*)
    FROM campaign_registry
    UNION ALL
    SELECT 'rate_card_load', 0, count(*) FROM rate_card_load
)
SELECT job, bad_pages, count(outcome) AS read_rows, count(*) FILTER (outcome = 'skipped') AS skipped_rows,
       count(*) FILTER (outcome = 'rejected') AS rejected_rows,
       count(*) FILTER (outcome = 'superseded') AS superseded_rows, saved_rows
FROM loads LEFT JOIN outcomes USING (job)
GROUP BY ALL
