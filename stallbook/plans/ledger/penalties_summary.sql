SELECT date_from, account, nm_id, bonus_type_name, count(*) AS line_count, sum(l.penalty)::DECIMAL(22, 2) AS penalty
FROM daily_ledger l
WHERE l.penalty <> 0
GROUP BY ALL
