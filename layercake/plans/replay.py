"""Replaying the daily order jobs over a range of purchase days, with kept versions.

:func:`replay_days` gives the result of running the daily bronze ingest and the daily
silver upsert for every day of a range in date order, as set-based Spark jobs:

* bronze receives each day's rows exactly as the daily append would (one write);
* each day's upsert batch (latest valid row per order of that day) is committed as
  version ``day`` of the silver history, so silver can be read as of any day;
* silver is the latest batch row per order, written once;
* the per-day merge counts come from each order's first day, by a running sum over the
  calendar (one row per day, bounded by the date span, not by the data).

:func:`replay_days_one_by_one` runs the real daily jobs in a loop; it is the baseline the
set-based replay is tested against, and the tool for short ranges.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.operators import history
from layercake.operators.dedup import drop_null_keys, latest_per_key
from layercake.plans import bronze
from layercake.plans.silver import ORDER_REQUIRED, daily_batches, upsert_orders_day
from layercake.plans.warehouse import PURCHASE_DATE, Warehouse
from layercake.sources.tables import overwrite_table


def replay_counts(landed: DataFrame, start: date, end: date) -> DataFrame:
    """Per day of ``start..end``: rows landed, source orders, updated, inserted, silver size."""
    spark = landed.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(PURCHASE_DATE))
    in_range = landed.where(F.col(PURCHASE_DATE).between(F.lit(start), F.lit(end)))
    rows = in_range.groupBy(PURCHASE_DATE).agg(F.count(F.lit(1)).alias("bronze_rows"))
    valid = drop_null_keys(in_range, ORDER_REQUIRED).select("order_id", PURCHASE_DATE).distinct()
    first = valid.groupBy("order_id").agg(F.min(PURCHASE_DATE).alias("_first"))
    per_day = valid.join(first, "order_id").groupBy(PURCHASE_DATE).agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(F.col("_first") < F.col(PURCHASE_DATE)).alias("updated"),
    )
    new = first.groupBy(F.col("_first").alias(PURCHASE_DATE)).agg(F.count(F.lit(1)).alias("_new"))
    # One row per calendar day: the running sum runs over the date span only.
    running = Window.orderBy(PURCHASE_DATE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    z = F.lit(0).cast("long")
    out = (days.join(rows, PURCHASE_DATE, "left").join(per_day, PURCHASE_DATE, "left").join(new, PURCHASE_DATE, "left")
           .select(PURCHASE_DATE,
                   F.coalesce("bronze_rows", z).alias("bronze_rows"),
                   F.coalesce("source_rows", z).alias("source_rows"),
                   F.coalesce("updated", z).alias("updated"),
                   F.coalesce("_new", z).alias("_new")))
    return out.select(PURCHASE_DATE, "bronze_rows", "source_rows", "updated",
                      (F.col("source_rows") - F.col("updated")).alias("inserted"),
                      F.sum("_new").over(running).cast("long").alias("silver_rows"))


def replay_days(spark: SparkSession, orders: DataFrame, wh: Warehouse, start: date, end: date,
                at=None) -> DataFrame:
    """Bronze, silver history and silver after the daily jobs ran for ``start..end`` in order.

    Returns the per-day merge counts (see :func:`replay_counts`), computed from bronze.
    """
    at = at or bronze.now()
    bronze.ingest_orders_range(spark, orders, wh.bronze_orders, start, end, at)
    # The rows bronze just received, with the same load time.
    landed = bronze.orders_of_days(orders, start, end, at)
    batches = daily_batches(landed)
    history.commit_all(batches, PURCHASE_DATE, wh.silver_orders_history)
    overwrite_table(silver_from_history(batches.withColumn(history.VERSION, F.col(PURCHASE_DATE))), wh.silver_orders)
    return replay_counts(landed, start, end)


def silver_from_history(hist: DataFrame) -> DataFrame:
    """Silver orders at the last committed version: latest batch row per order."""
    cols = [c for c in hist.columns if c != history.VERSION]
    return latest_per_key(hist.select("order_id", history.VERSION, *[c for c in cols if c != "order_id"]),
                          ["order_id"], first=(history.VERSION,)).select(*cols)


def silver_as_of(spark: SparkSession, wh: Warehouse, day: date) -> DataFrame:
    """Silver orders as committed after ``day``; a day before the first commit is an error."""
    hist = spark.read.parquet(wh.silver_orders_history)
    return history.as_of(hist, ["order_id"], day, strict_upper=False)


def replay_days_one_by_one(spark: SparkSession, orders: DataFrame, wh: Warehouse, start: date, end: date,
                           at=None) -> list[dict]:
    """Run the daily bronze ingest and silver upsert for each day in order (real loop)."""
    out = []
    day = start
    while day <= end:
        n = bronze.ingest_orders_day(spark, orders, wh.bronze_orders, day, at)
        merged = upsert_orders_day(spark, wh, day, commit_history=True) if n else \
            {"source_rows": 0, "updated": 0, "inserted": 0, "partitions": []}
        out.append({"purchase_date": day, "bronze_rows": n, "partitions": len(merged["partitions"]),
                    **{k: merged[k] for k in ("source_rows", "updated", "inserted")}})
        day = date.fromordinal(day.toordinal() + 1)
    return out
