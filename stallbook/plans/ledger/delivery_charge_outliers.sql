WITH lines AS (
    SELECT rrd_id, account, date_from, nm_id, delivery_rub FROM daily_ledger WHERE delivery_rub > 0 AND nm_id <> 0
), medians AS (
    SELECT nm_id, list_sort(list(delivery_rub))[(count(*) + 1) // 2] AS median_charge
    FROM lines GROUP BY nm_id HAVING count(*) >= 20
), usual AS (
    SELECT nm_id, median_charge,
           list_sort(list(abs(delivery_rub - median_charge)))[(count(*) + 1) // 2]::DECIMAL(12, 2) AS median_deviation
    FROM lines JOIN medians USING (nm_id) GROUP BY nm_id, median_charge
)
SELECT * FROM lines JOIN usual USING (nm_id)
WHERE delivery_rub > 2 * median_charge AND delivery_rub > median_charge + 6 * median_deviation
