-- uses: ledger_versions
WITH weekly AS (
    SELECT * FROM ledger_versions WHERE rrd_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rrd_id ORDER BY page_id DESC, position DESC) = 1
), checked AS (
    SELECT w.rrd_id, w.account, w.period_start, w.ppvz_for_pay, count(d.rrd_id) = 0 AS missing,
           bool_or(d.rrd_id IS NOT NULL
               AND d.ppvz_for_pay IS NOT DISTINCT FROM w.ppvz_for_pay
               AND d.delivery_rub IS NOT DISTINCT FROM w.delivery_rub
               AND d.penalty IS NOT DISTINCT FROM w.penalty
               AND d.deduction IS NOT DISTINCT FROM w.deduction) AS matched
    FROM weekly w LEFT JOIN daily_ledger d ON d.rrd_id = w.rrd_id
    GROUP BY ALL
)
SELECT account, period_start, count(*) AS line_count, count(*) FILTER (matched) AS matched_count,
       count(*) FILTER (NOT matched AND NOT missing) AS differing_count, count(*) FILTER (missing) AS missing_count,
       coalesce(sum(ppvz_for_pay) FILTER (NOT matched), 0)::DECIMAL(22, 2) AS unmatched_for_pay
FROM checked
GROUP BY ALL
