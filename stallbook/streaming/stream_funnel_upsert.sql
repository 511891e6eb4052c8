-- uses: current_funnel
SELECT nm_id, date, record_id, load_date, account, wild, open_count, cart_count, order_count, orders_sum,
       buyout_count, buyout_sum, cancel_count, cancel_sum, stocks_wb, stocks_mp, avg_price
FROM current_funnel
