-- uses: current_funnel
SELECT row_number() OVER (ORDER BY month, sum(f.orders_sum) DESC NULLS FIRST, account, f.wild NULLS LAST) AS row_no,
       month, coalesce(f.wild, '0') AS wild, account,
       coalesce(sum(COLUMNS('^(open|cart|orders?|buyout|cancel)_(count|sum)$')), 0)::BIGINT,
       coalesce(round(avg(avg_price)::DECIMAL(30, 8), 2), 0)::DECIMAL(12, 2) AS avg_price
FROM current_funnel f
GROUP BY month, f.wild, account
