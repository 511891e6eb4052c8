"""Schema of a weekly settlement line."""

LINE_KEY = ("realizationreport_id", "rrd_id", "srid")

# Full ledger columns, in order. Names match the marketplace's field names.
LEDGER_COLUMNS = {
    "realizationreport_id": "int",
    "date_from": "date",
    "date_to": "date",
    "create_dt": "date",
    "currency_name": "string",
    "suppliercontract_code": "string",
    "rrd_id": "bigint",
    "gi_id": "bigint",
    "dlv_prc": "string",
    "fix_tariff_date_from": "date",
    "fix_tariff_date_to": "date",
    "subject_name": "string",
    "nm_id": "bigint",
    "brand_name": "string",
    "sa_name": "string",
    "ts_name": "string",
    "barcode": "string",
    "doc_type_name": "string",
    "quantity": "int",
    "retail_price": "decimal(12,2)",
    "retail_amount": "decimal(12,2)",
    "sale_percent": "smallint",
    "commission_percent": "decimal(5,2)",
    "office_name": "string",
    "supplier_oper_name": "string",
    "order_dt": "timestamp_ntz",
    "sale_dt": "timestamp_ntz",
    "rr_dt": "date",
    "shk_id": "bigint",
    "retail_price_withdisc_rub": "decimal(12,2)",
    "delivery_amount": "int",
    "return_amount": "int",
    "delivery_rub": "decimal(12,2)",
    "gi_box_type_name": "string",
    "product_discount_for_report": "decimal(5,2)",
    "supplier_promo": "decimal(12,2)",
    "ppvz_spp_prc": "decimal(5,2)",
    "ppvz_kvw_prc_base": "decimal(5,2)",
    "ppvz_kvw_prc": "decimal(5,2)",
    "sup_rating_prc_up": "decimal(5,2)",
    "is_kgvp_v2": "boolean",
    "ppvz_sales_commission": "decimal(12,2)",
    "ppvz_for_pay": "decimal(12,2)",
    "ppvz_reward": "decimal(12,2)",
    "acquiring_fee": "decimal(12,2)",
    "acquiring_percent": "decimal(5,2)",
    "payment_processing": "string",
    "acquiring_bank": "string",
    "ppvz_vw": "decimal(12,2)",
    "ppvz_vw_nds": "decimal(12,2)",
    "ppvz_office_name": "string",
    "ppvz_office_id": "int",
    "ppvz_supplier_id": "int",
    "ppvz_supplier_name": "string",
    "ppvz_inn": "string",
    "declaration_number": "string",
    "bonus_type_name": "string",
    "sticker_id": "string",
    "site_country": "string",
    "srv_dbs": "boolean",
    "penalty": "decimal(12,2)",
    "additional_payment": "decimal(12,2)",
    "rebill_logistic_cost": "decimal(12,2)",
    "rebill_logistic_org": "string",
    "storage_fee": "decimal(12,2)",
    "deduction": "decimal(12,2)",
    "acceptance": "decimal(12,2)",
    "assembly_id": "bigint",
    "srid": "string",
    "report_type": "smallint",
    "is_legal_entity": "boolean",
    "trbx_id": "string",
    "installment_cofinancing_amount": "decimal(12,2)",
    "wibes_wb_discount_percent": "smallint",
    "cashback_amount": "decimal(12,2)",
    "cashback_discount": "decimal(12,2)",
    "account": "varchar(50)",
    "payment_schedule": "decimal(10,2)",
    "order_uid": "string",
    "kiz": "string",
    "cashback_commission_change": "int",
    "delivery_method": "string",
}

# The account is not in the line's payload; it is the account that requested the page.
SOURCE_FIELDS = {
    name: data_type for name, data_type in LEDGER_COLUMNS.items() if name != "account"
}
