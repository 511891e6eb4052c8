-- uses: ledger_lines
WITH lines AS (
    SELECT account, (create_dt - date_from)::INTEGER AS delay_days, net,
           cume_dist() OVER (PARTITION BY account ORDER BY create_dt - date_from) AS share
    FROM ledger_lines WHERE date_from IS NOT NULL AND create_dt IS NOT NULL
)
SELECT account, delay_days, count(*) AS line_count, sum(net)::DECIMAL(22, 2) AS net_payout, max(share) AS share_arrived
FROM lines
GROUP BY ALL
