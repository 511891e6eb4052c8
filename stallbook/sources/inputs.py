"""The input tables and their declared schemas. Each is a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

FUNNEL_PRODUCT_FIELDS = """
    vendorCode string, title string, subjectId bigint, subjectName string, brandName string,
    productRating decimal(5,2), feedbackRating decimal(5,2),
    stocks struct<wb bigint, mp bigint, balanceSum bigint>"""

FUNNEL_STATISTIC = """struct<selected struct<
    period struct<start date, end date>,
    openCount bigint, cartCount bigint, orderCount bigint, orderSum bigint,
    buyoutCount bigint, buyoutSum bigint, cancelCount bigint, cancelSum bigint, addToWishlist bigint,
    avgPrice decimal(12,2), avgOrdersCountPerDay decimal(10,2), shareOrderPercent decimal(10,2),
    timeToReady struct<days bigint, hours bigint, mins bigint>, localizationPercent decimal(10,2)>>"""

PAGES_SCHEMA = "page_id bigint, feed string, account string, load_date date, period_start date, period_end date, body string"

SCHEMAS = {
    "daily_ledger": """
        rrd_id bigint, realizationreport_id bigint, account string, date_from date, create_dt date,
        srid string, nm_id bigint, subject_name string, sa_name string, doc_type_name string,
        supplier_oper_name string, bonus_type_name string, office_name string,
        order_dt timestamp_ntz, sale_dt timestamp_ntz, quantity int, retail_amount decimal(12,2),
        commission_percent decimal(5,2), ppvz_for_pay decimal(12,2), delivery_rub decimal(12,2),
        penalty decimal(12,2), deduction decimal(12,2), storage_fee decimal(12,2),
        acceptance decimal(12,2), cashback_discount decimal(12,2)""",
    "funnel_records": f"""
        record_id bigint, account string, load_date date, nm_id bigint,
        product struct<{FUNNEL_PRODUCT_FIELDS}>, statistic {FUNNEL_STATISTIC}""",
    "api_pages": PAGES_SCHEMA,
    "ledger_resends": PAGES_SCHEMA,
    "mp_orders": """
        srid string, article_id bigint, date date, price_with_disc decimal(12,2), loaded_at timestamp_ntz""",
    "mp_sales": """
        srid string, article_id bigint, date date, price_with_disc decimal(12,2), is_realization boolean,
        loaded_at timestamp_ntz""",
    "articles": "nm_id bigint, account string, local_vendor_code string, subject_name string",
    "cost_price": "local_vendor_code string, date date, purchase_price decimal(12,2)",
    "product_days": """
        article_id bigint, date date, account string, orders_count bigint, sales_count bigint,
        orders_sum_rub decimal(12,2), sales_sum decimal(12,2), purchase_price decimal(12,2),
        adv_spend decimal(12,2), bonuses decimal(12,2), profit_by_cond_orders decimal(12,2),
        profit_by_cond_sales decimal(12,2), profit_by_orders decimal(12,2), net_profit decimal(12,2),
        sum_net_profit decimal(12,2)""",
    "advert_spend": """
        advert_id bigint, date date, payment_type string, upd_sum decimal(12,2), upd_time timestamp_ntz""",
    "advert_stat": """
        campaign_id bigint, date date, account string, article_id bigint, view_count bigint,
        click_count bigint""",
    "rate_sheet": """
        row_no bigint, upload_no int, subject_name string, fbo_individual_conditions decimal(5,2),
        fbs_individual_conditions decimal(5,2), date_from date""",
    "unit_sheet": """
        row_no bigint, article string, product_name string, price string, purchase_cost string,
        vat string, note string""",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from a file are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the same order."""
    return [read_input(spark, data_dir, name) for name in names]


def read_upload(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a manually maintained table with its actual schema, so a job can reject it if a column is missing."""
    return spark.read.parquet(input_path(data_dir, name))
