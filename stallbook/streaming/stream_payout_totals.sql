-- uses: daily_payable
SELECT date_from, account, line_count, coalesce(payable, 0)::DECIMAL(22, 2) AS total_payable,
       coalesce(repaid, 0)::DECIMAL(22, 2) AS credit
FROM daily_payable
