-- uses: page_records, ledger_cells
-- The key and the payout amounts of each weekly settlement record.
SELECT r.page_id, r.position, r.account, r.load_date, r.period_start, r.period_end,
       max(try_cast(number AS BIGINT)) FILTER (field = 'realizationreport_id' AND type LIKE '%BIGINT')
           AS realizationreport_id,
       max(try_cast(number AS BIGINT)) FILTER (field = 'rrd_id' AND type LIKE '%BIGINT') AS rrd_id,
       max(text) FILTER (field = 'srid' AND type = 'VARCHAR') AS srid,
       max(amount) FILTER (field = 'ppvz_for_pay') AS ppvz_for_pay,
       max(amount) FILTER (field = 'delivery_rub') AS delivery_rub,
       max(amount) FILTER (field = 'penalty') AS penalty,
       max(amount) FILTER (field = 'deduction') AS deduction
FROM page_records r LEFT JOIN ledger_cells USING (page_id, position)
WHERE r.feed = 'ledger'
GROUP BY ALL
