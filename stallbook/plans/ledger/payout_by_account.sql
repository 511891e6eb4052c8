-- uses: daily_payable
SELECT date_from, coalesce(payable, 0)::DECIMAL(22, 2) AS total_payable, coalesce(repaid, 0)::DECIMAL(22, 2) AS credit,
       account
FROM daily_payable
WHERE date_from >= DATE '2026-01-01'
