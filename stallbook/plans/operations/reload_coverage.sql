WITH arrivals AS (
    SELECT account, load_date, 'day' AS grain, statistic.selected.period.start AS period_start,
           statistic.selected.period."end" AS period_end
    FROM funnel_records
    UNION ALL
    SELECT account, load_date, CASE feed WHEN 'ledger' THEN 'week' WHEN 'funnel_month' THEN 'month' END,
           period_start, period_end
    FROM api_pages
), periods (grain, period_start, period_end) AS (
    SELECT 'day', d::DATE, d::DATE FROM generate_series(DATE '2025-12-31', DATE '2026-01-27', INTERVAL 1 DAY) t(d)
    UNION ALL
    SELECT 'week', d::DATE, d::DATE + 6 FROM generate_series(DATE '2026-01-12', DATE '2026-01-19', INTERVAL 7 DAY) t(d)
    UNION ALL
    SELECT 'month', d::DATE, least(last_day(d), DATE '2026-01-27')
    FROM generate_series(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)
), due AS (
    SELECT account, unnest((SELECT list(periods) FROM periods), recursive := true)
    FROM (SELECT DISTINCT account FROM arrivals)
)
SELECT due.*, count(*) FILTER (load_date <= DATE '2026-01-28') AS landed
FROM due LEFT JOIN arrivals USING (account, grain, period_start, period_end)
GROUP BY ALL
