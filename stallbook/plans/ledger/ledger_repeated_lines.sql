-- uses: ledger_lines
WITH copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY date_from, account, realizationreport_id, rrd_id, srid ORDER BY net DESC) AS copy_no
    FROM ledger_lines WHERE date_from IS NOT NULL
)
SELECT date_from, account, count(*) FILTER (copy_no = 2) AS repeated_lines, count(*) AS extra_copies,
       sum(net)::DECIMAL(22, 2) AS extra_payout
FROM copies
WHERE copy_no > 1
GROUP BY ALL
