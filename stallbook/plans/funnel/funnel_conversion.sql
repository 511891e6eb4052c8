-- uses: current_funnel
WITH weeks AS (
    SELECT account, subject_name, date_trunc('week', date)::DATE AS week_start,
           coalesce(sum(COLUMNS('^(open|cart|order|buyout|cancel)_count$')), 0)::BIGINT
    FROM current_funnel GROUP BY 1, 2, 3
)
SELECT w.*, w.cart_count / nullif(w.open_count, 0) AS cart_rate, w.order_count / nullif(w.cart_count, 0) AS order_rate,
       w.buyout_count / nullif(w.buyout_count + w.cancel_count, 0) AS buyout_rate,
       w.order_count - p.order_count AS order_change
FROM weeks w
LEFT JOIN weeks p
    ON p.account = w.account AND p.subject_name IS NOT DISTINCT FROM w.subject_name AND p.week_start = w.week_start - 7
