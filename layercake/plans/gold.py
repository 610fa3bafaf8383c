"""Gold: the sales fact at order-line grain and the Type 1 customer and product dimensions.

The fact joins silver orders to silver items (inner: orders without lines and lines
without an order stay out) and is upserted on ``(order_id, order_item_id)``, so an order
that repeats a product keeps all its lines and a second run changes nothing. The
dimensions are projections of silver upserted on their id: matched ids take the new
values, new ids are inserted and ids that left silver stay, because old facts still
point at them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators.merge import changed_rows, upsert_table
from layercake.operators.transforms import select_rename
from layercake.plans import loaded_days, reports
from layercake.plans.silver import checked
from layercake.plans.warehouse import PURCHASE_DATE, Warehouse
from layercake.session import materialize
from layercake.sources.tables import EmptyBatchError, Table, append_partitioned, guarded_write, overwrite_table, table_scan

class NotReadyError(RuntimeError):
    """Silver is not ready for a gold refresh (orders missing, or an empty full load)."""


#: Source column -> dimension column, for the two Type 1 dimensions.
CUSTOMER_DIMENSION = {"customer_id": "customer_id", "customer_city": "city", "customer_state": "state"}
PRODUCT_DIMENSION = {"product_id": "product_id", "product_category_name": "category"}


def sales_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Fact rows: one per silver item whose order is in silver orders.

    ``orders`` is unique on ``order_id``; the join is an equi-join on that key, so Spark
    picks a broadcast or a sort-merge join from the sizes it sees at run time.
    """
    o = orders.select("order_id", "customer_id", PURCHASE_DATE)
    i = items.select("order_id", "order_item_id", "product_id",
                     F.col("price").alias("item_value"), "freight_value")
    return i.join(o, "order_id", "inner").select(
        "order_id", "order_item_id", "customer_id", "product_id", PURCHASE_DATE, "item_value", "freight_value")


def customer_dimension(customers: DataFrame) -> DataFrame:
    return select_rename(customers, CUSTOMER_DIMENSION)


def product_dimension(products: DataFrame) -> DataFrame:
    return select_rename(products, PRODUCT_DIMENSION)


def upsert_fact(spark: SparkSession, wh: Warehouse, start: date | None = None, end: date | None = None) -> dict:
    """Build the fact from silver and upsert it; fails when the join is empty.

    With ``start``/``end`` only orders purchased in that range are joined, and only
    their date partitions (plus those of lines that move) are rewritten. Changes to
    lines of orders outside the range are not picked up by such a run.
    """
    orders = table_scan(spark, wh.silver_orders)
    if start is not None:
        orders = orders.where(F.col(PURCHASE_DATE).between(F.lit(start), F.lit(end)))
    lines = sales_lines(orders, table_scan(spark, wh.silver_items))
    result = upsert_table(spark, lines, wh.fact_sales)
    if not result["source_rows"]:
        raise EmptyBatchError("the join of silver orders and items is empty")
    return result


def rebuild_fact(spark: SparkSession, wh: Warehouse, check: Column | None = None) -> int:
    """Build the fact from silver anew and replace the old one; returns its rows.

    The old fact stays as it is until the new one is complete, also if the build fails: because the
    join is empty, or because ``check`` isn't true for a line.
    """
    lines = sales_lines(table_scan(spark, wh.silver_orders), table_scan(spark, wh.silver_items))
    if check is not None:
        lines = checked(lines, check, "order_id")
    return guarded_write(lines, lambda df: overwrite_table(df, wh.fact_sales), on_empty="fail")


def upsert_dimension(spark: SparkSession, source: DataFrame, dim: Table) -> dict:
    """Apply a projected dimension as a Type 1 upsert; an empty source changes nothing."""
    if source.isEmpty():
        return {"source_rows": 0, "updated": 0, "inserted": 0}
    return upsert_table(spark, source, dim)


def refresh_dimensions_gold(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Bring both dimensions up to date with silver; return the members that this changed.

    One row per inserted or updated member: ``table_name``, ``member_id``, ``change`` and its city,
    state and category now. Members are compared on the columns of the dimension alone, and only
    the parts that hold changed ones are rewritten.
    """
    reports_of = []
    for dim, silver_table, project in ((wh.dim_customers, wh.silver_customers, customer_dimension), (wh.dim_products, wh.silver_products, product_dimension)):
        changed = materialize(changed_rows(table_scan(spark, dim), project(table_scan(spark, silver_table)), dim.keys))
        upsert_dimension(spark, changed.drop("change"), dim)
        values = [(F.col(c) if c in dim.columns else F.lit(None).cast("string")).alias(c) for c in ("city", "state", "category")]
        reports_of.append(changed.select(F.lit(dim.name).alias("table_name"), F.col(dim.keys[0]).alias("member_id"), "change", *values))
    return reports_of[0].unionByName(reports_of[1])


def refresh_star(spark: SparkSession, wh: Warehouse, since_last: bool = False) -> DataFrame:
    """Check readiness and non-empty silver, then build the fact and both dimensions.

    Fails before any gold write when a bronze day still has valid orders missing from
    silver orders, or when a silver full-load table is empty. With ``since_last`` only the days
    that bronze runs have loaded since the last refresh are checked; streams and incremental
    intakes don't record days, so leave it off beside them. Returns the row count of each gold
    table after the run.
    """
    landed, run = table_scan(spark, wh.bronze_orders), loaded_days.last_run(spark, wh.bronze_orders)
    if since_last:
        checked_run = table_scan(spark, wh.star_checks).agg(F.max("run")).first()[0] or 0
        landed = landed.where(loaded_days.loaded_after(spark, wh.bronze_orders, checked_run))
    ready = reports.layer_readiness(landed, table_scan(spark, wh.silver_orders))
    if not ready.where(~F.col("ready")).isEmpty():
        raise NotReadyError("silver orders are not ready for every bronze day")
    for t in (wh.silver_items, wh.silver_customers, wh.silver_products):
        if table_scan(spark, t).isEmpty():
            raise NotReadyError(f"{t.name} is empty")
    upsert_fact(spark, wh)
    refresh_dimensions_gold(spark, wh)
    append_partitioned(spark.createDataFrame([(run,)], wh.star_checks.schema), wh.star_checks)
    counts = [(t.name, table_scan(spark, t).count()) for t in (wh.fact_sales, wh.dim_customers, wh.dim_products)]
    return spark.createDataFrame(counts, "table_name string, rows bigint")
