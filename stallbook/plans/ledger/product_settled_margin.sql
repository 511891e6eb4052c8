-- uses: ledger_lines, daily_costs
WITH months AS (
    SELECT l.nm_id, month_start, coalesce(sum(sign * retail_amount), 0)::DECIMAL(22, 2) AS revenue,
           sum(net)::DECIMAL(22, 2) AS net_payout,
           coalesce(sum(sign * quantity * highest), 0)::DECIMAL(22, 2) AS goods_cost,
           count(*) FILTER (sign <> 0 AND highest IS NULL) AS uncosted_lines
    FROM ledger_lines l
    LEFT JOIN articles a ON a.nm_id = l.nm_id
    ASOF LEFT JOIN daily_costs c ON c.local_vendor_code = a.local_vendor_code AND l.date_from >= c.date
    WHERE l.date_from IS NOT NULL AND l.nm_id <> 0
    GROUP BY ALL
)
SELECT *, (net_payout - goods_cost)::DECIMAL(22, 2) AS margin,
       coalesce(round((100 * margin::DOUBLE / nullif(revenue, 0))::DECIMAL(30, 9), 2), 0)::DECIMAL(22, 2)
           AS margin_percent
FROM months
