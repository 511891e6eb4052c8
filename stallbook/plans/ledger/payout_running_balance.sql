-- uses: ledger_lines
WITH reported AS (
    SELECT account, date_from, sum(net) AS net, sum(loan) AS loan
    FROM ledger_lines WHERE date_from IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT account, unnest(generate_series(min(date_from), max(date_from), INTERVAL 1 DAY))::DATE AS date
    FROM reported GROUP BY account
)
SELECT c.account, date,
       coalesce(sum(net) FILTER (date_from = date), 0)::DECIMAL(22, 2) AS payable,
       coalesce(sum(net) FILTER (date_from >= date - 6), 0)::DECIMAL(22, 2) AS payable_7d,
       sum(net)::DECIMAL(22, 2) AS balance, coalesce(sum(loan), 0)::DECIMAL(22, 2) AS loans_repaid
FROM calendar c JOIN reported r ON r.account = c.account AND date_from <= date
GROUP BY ALL
