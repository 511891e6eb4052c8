SELECT local_vendor_code, date, max(purchase_price) AS highest, avg(purchase_price) AS mean
FROM cost_price
WHERE local_vendor_code IS NOT NULL AND date IS NOT NULL AND purchase_price IS NOT NULL
GROUP BY ALL
