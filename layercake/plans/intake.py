"""Incremental refresh: take in only the rows that landed since the last run, from bronze to the fact.

A control table keeps the landing time up to which rows were taken in. The rows after it go to
bronze, are merged into silver and bring up to date the fact lines of every order among them. New
rows may belong to any purchase day. If a run stops midway, the next one starts from the same
position and gives the same tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators.lookup import bounded_broadcast
from layercake.operators.merge import changed_rows, upsert_table
from layercake.plans import bronze, silver
from layercake.plans.gold import sales_lines
from layercake.plans.warehouse import INTAKE, PURCHASE_DATE, Warehouse
from layercake.session import materialize
from layercake.sources.tables import Table, append_partitioned, overwrite_table, replace_partitions, table_scan

LANDED = "extracted_at"


def _landed(rows: DataFrame, after: datetime | None, upto: datetime | None) -> DataFrame:
    """Rows with a landing time after one time and up to another, either of which may be open."""
    for limit, within in ((after, F.col(LANDED) > F.lit(after).cast("timestamp_ntz")), (upto, F.col(LANDED) <= F.lit(upto).cast("timestamp_ntz"))):
        rows = rows.where(within) if limit is not None else rows
    return rows


def _land_once(spark: SparkSession, rows: DataFrame, table: Table, after: datetime | None, again: bool) -> None:
    """Append rows to bronze, in place of those that a stopped run has left there."""
    if not again:
        append_partitioned(rows, table)
        return
    earlier = _landed(table_scan(spark, table), None, after) if after is not None else table_scan(spark, table).limit(0)
    whole = earlier.unionByName(rows)
    if table.partition_by:
        days = [r[0] for r in rows.select(table.partition_by).distinct().collect()]
        replace_partitions(whole.where(F.col(table.partition_by).isin(days)), table)
    else:
        overwrite_table(whole, table)


def position(spark: SparkSession, wh: Warehouse) -> tuple[datetime | None, bool]:
    """The landing time up to which rows were taken in, and whether a later run has stopped midway."""
    done, begun = table_scan(spark, wh.intake).agg(F.max(F.when(F.col("done"), F.col("upto"))), F.max("upto")).first()
    return done, begun != done


def take_in(spark: SparkSession, orders: DataFrame, items: DataFrame, wh: Warehouse, upto: datetime | None = None) -> DataFrame:
    """Take in the orders and order lines that landed since the last run, up to ``upto`` if given.

    Returns the fact lines that this run inserted or updated, as they are now, with ``change``; a run
    without new rows returns none. Afterwards bronze, silver orders, silver items and the fact equal
    a full build from all rows taken in: a late row never replaces one of a later purchase day.
    """
    after, stopped = position(spark, wh)
    new_orders, new_items = (_landed(rows, after, upto) for rows in (orders, items))
    last = new_orders.select(LANDED).unionByName(new_items.select(LANDED)).agg(F.max(LANDED)).first()[0]
    lines = table_scan(spark, wh.fact_sales)
    if last is None:
        return lines.limit(0).withColumn("change", F.lit(""))
    # Rows that land while this run works are left to the next one.
    new_orders, new_items = (_landed(rows, after, last) for rows in (orders, items))
    _note(spark, wh, last, False)

    at = bronze.now()
    landed = bronze.land_orders(new_orders, at).where(F.col(PURCHASE_DATE).isNotNull())
    _land_once(spark, landed, wh.bronze_orders, after, stopped)
    stamped = bronze.stamp_ingestion(new_items, at)
    _land_once(spark, stamped, wh.bronze_items, after, stopped)

    silver.upsert_landed(spark, wh, landed)
    latest = silver.clean_latest(stamped, wh.silver_items.keys)
    upsert_table(spark, latest, wh.silver_items, check=False)

    # All lines of the orders among the new rows are compared with the fact, not just those changed
    # in silver by this run: one that stopped may have changed silver and not the fact.
    touched = materialize(silver.valid_orders(landed).select("order_id").union(latest.select("order_id")).distinct())
    touched = bounded_broadcast(touched)
    current = sales_lines(*(table_scan(spark, t).join(touched, "order_id", "left_semi") for t in (wh.silver_orders, wh.silver_items)))
    changes = materialize(changed_rows(table_scan(spark, wh.fact_sales), current.select(*wh.fact_sales.columns), wh.fact_sales.keys))
    upsert_table(spark, changes.drop("change"), wh.fact_sales, check=False)
    _note(spark, wh, last, True)
    return changes


def _note(spark: SparkSession, wh: Warehouse, upto: datetime, done: bool) -> None:
    append_partitioned(spark.createDataFrame([(upto, done)], INTAKE), wh.intake)
