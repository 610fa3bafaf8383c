"""Take faulty deliveries of orders back out of bronze, silver and the sales fact."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators import change_log
from layercake.operators.lookup import bounded_broadcast
from layercake.operators.merge import delete_rows, upsert_table
from layercake.plans import silver
from layercake.plans.gold import sales_lines
from layercake.plans.warehouse import INGESTED_AT, PURCHASE_DATE, Warehouse
from layercake.session import materialize
from layercake.sources.tables import exists, table_scan


def withdraw_deliveries(spark: SparkSession, wh: Warehouse, first: date, last: date) -> DataFrame:
    """Withdraw all order rows that were delivered on the days ``first..last``.

    Afterwards the three tables equal a full build without those rows: an order whose silver row was
    among them falls back to its last sound delivery, or goes if it has none. Kept versions of silver
    orders lose the rows too. Only date partitions with affected orders are rewritten. Returns one row
    per such order: ``change`` (``restored`` or ``removed``), its status and purchase date before and
    after, and how many fact lines were deleted with it.

    Silver is changed last, and what is affected is read from it, so a run that stops midway can be
    repeated; withdrawing the same days again changes nothing.
    """
    faulty = F.to_date("extracted_at").between(F.lit(first), F.lit(last))
    delete_rows(spark, wh.bronze_orders, {}, faulty)
    versions = wh.silver_orders_versions
    if exists(spark, versions):
        held = materialize(table_scan(spark, versions).where(faulty).select("order_id").distinct())
        sound = table_scan(spark, wh.bronze_orders).join(bounded_broadcast(held), "order_id", "left_semi")
        silver.commit_orders(spark, wh, silver.daily_batches(sound))
        delete_rows(spark, versions, {}, faulty)  # of days on which the order has no sound row

    before = materialize(table_scan(spark, wh.silver_orders).where(faulty).select(
        "order_id", F.col("order_status").alias("old_status"), F.col(PURCHASE_DATE).alias("old_date")))
    ids = bounded_broadcast(before.select("order_id"))
    restored = materialize(silver.latest_orders(table_scan(spark, wh.bronze_orders).join(ids, "order_id", "left_semi")))
    removed = materialize(before.join(restored, "order_id", "left_anti").select("order_id"))

    lines = table_scan(spark, wh.fact_sales).join(bounded_broadcast(removed), "order_id", "left_semi")
    deleted = materialize(lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("deleted_lines")))
    upsert_table(spark, sales_lines(restored, table_scan(spark, wh.silver_items).join(ids, "order_id", "left_semi")), wh.fact_sales, check=False)
    delete_rows(spark, wh.fact_sales, {"order_id": removed})

    if change_log.begun(spark, wh.order_changes):
        change_log.apply(spark, restored, wh.silver_orders, wh.order_changes, ignore=[INGESTED_AT])
        change_log.erase(spark, wh.silver_orders, wh.order_changes, {"order_id": removed})
    else:
        upsert_table(spark, restored, wh.silver_orders, check=False)
    delete_rows(spark, wh.silver_orders, {"order_id": removed})

    after = restored.select("order_id", F.col("order_status").alias("new_status"), F.col(PURCHASE_DATE).alias("new_date"))
    change = F.when(F.col("new_date").isNull(), "removed").otherwise("restored")
    return before.join(after, "order_id", "left").join(deleted, "order_id", "left").select(
        "order_id", change.alias("change"), "old_status", "new_status", "old_date", "new_date", F.coalesce("deleted_lines", F.lit(0)).alias("deleted_lines"))
