-- uses: daily_payable
SELECT date_from, coalesce(sum(payable), 0)::DECIMAL(22, 2) AS total_payable
FROM daily_payable
WHERE date_from >= DATE '2026-01-27'
GROUP BY date_from
