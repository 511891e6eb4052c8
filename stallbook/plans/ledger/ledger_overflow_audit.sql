-- uses: ledger_cells
SELECT field, count(*) AS offender_count, max(digits::DOUBLE) AS max_value,
       list(digits::DOUBLE ORDER BY page_id, position)[1:5] AS first_values
FROM ledger_cells
WHERE coalesce(number > 999.99, digits::DOUBLE > 999.99) AND field IN (
    'retail_price', 'retail_amount', 'sale_percent', 'commission_percent', 'retail_price_withdisc_rub',
    'delivery_amount', 'return_amount', 'delivery_rub', 'product_discount_for_report', 'supplier_promo',
    'ppvz_spp_prc', 'ppvz_kvw_prc_base', 'ppvz_kvw_prc', 'sup_rating_prc_up', 'ppvz_sales_commission',
    'ppvz_for_pay', 'ppvz_reward', 'acquiring_fee', 'payment_processing', 'ppvz_vw', 'ppvz_vw_nds', 'penalty',
    'additional_payment', 'rebill_logistic_cost', 'storage_fee', 'deduction', 'acceptance',
    'installment_cofinancing_amount', 'wibes_wb_discount_percent', 'cashback_amount', 'cashback_discount',
    'cashback_commission_change')
GROUP BY field
