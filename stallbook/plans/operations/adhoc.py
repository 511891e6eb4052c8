"""Ad hoc SQL queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stallbook.defaults import AS_OF
from stallbook.functions.periods import trailing_days
from stallbook.operators.shaping import zero_fill
from stallbook.plans.catalog.cards import VAT_RATES, stored_vat_rates
from stallbook.session import list_paths
from stallbook.sinks.warehouse import Warehouse
from stallbook.sources.inputs import SCHEMAS, input_path, read_input

# Orders per account and category in a date range. Orders are pre-aggregated by product before the join
# to avoid data skew from best-sellers.
ORDERS_BY_CATEGORY = """
    SELECT a.account,
           a.subject_name,
           sum(o.order_rows) AS order_rows,
           sum(o.priced_rows) AS priced_rows,
           CAST(sum(o.amount) AS DECIMAL(22, 2)) AS orders_sum,
           CAST(try_divide(CAST(sum(o.amount) AS DECIMAL(22, 2)), sum(o.priced_rows)) AS DECIMAL(12, 2))
               AS avg_price
    FROM (
        SELECT article_id, count(*) AS order_rows, count(price_with_disc) AS priced_rows,
               sum(price_with_disc) AS amount
        FROM mp_orders
        WHERE date BETWEEN :first_day AND :last_day
        GROUP BY article_id
    ) o
    LEFT JOIN articles a ON a.nm_id = o.article_id
    GROUP BY a.account, a.subject_name
"""


def adhoc_sql_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    statement: str = ORDERS_BY_CATEGORY,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL statement against the stored tables and fill missing values with zeros.

    Parameters use `:name` syntax and are bound as values, never interpolated into the SQL. `:first_day` and
    `:last_day` default to the 30 days before the default business date.
    """
    register_tables(spark, data_dir, warehouse_dir)
    return zero_fill(
        spark.sql(
            statement, args={**trailing_days(AS_OF, 30)._asdict(), **(parameters or {})}
        )
    )


def register_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> None:
    """Register the input tables, and any tables that jobs have written to `warehouse_dir`, as temporary views."""
    for name in SCHEMAS:
        if list_paths(spark, input_path(data_dir, name)):
            read_input(spark, data_dir, name).createOrReplaceTempView(name)
    if warehouse_dir:
        warehouse = Warehouse(spark, warehouse_dir)
        for versions_dir in list_paths(
            spark, warehouse.path("editions", "tables", "*")
        ):
            warehouse.staged("tables", versions_dir.rpartition("/")[2]).recover()
        shard_paths = list_paths(spark, warehouse.path("tables", "*", "shard=*"))
        for table_dir in {shard_path.rpartition("/")[0] for shard_path in shard_paths}:
            spark.read.parquet(table_dir).drop("shard").createOrReplaceTempView(
                table_dir.rpartition("/")[2]
            )
        # Register VAT rates separately: their table directory alone does not include the latest batches.
        if (vat_rates := stored_vat_rates(warehouse)).exists():
            vat_rates.read().createOrReplaceTempView(VAT_RATES.name)
