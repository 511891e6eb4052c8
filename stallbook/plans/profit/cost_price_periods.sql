-- uses: daily_costs
WITH starts AS (
    SELECT * FROM daily_costs
    QUALIFY highest IS DISTINCT FROM lag(highest) OVER (PARTITION BY local_vendor_code ORDER BY date)
), periods AS (
    SELECT local_vendor_code, date AS date_from,
           coalesce(lead(date) OVER (PARTITION BY local_vendor_code ORDER BY date) - 1, DATE '2100-12-31') AS date_to,
           highest AS purchase_price
    FROM starts
)
SELECT p.*, count(*) AS snapshot_days
FROM daily_costs c ASOF JOIN periods p ON c.local_vendor_code = p.local_vendor_code AND c.date >= p.date_from
GROUP BY ALL
