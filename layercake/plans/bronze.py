"""Bronze: land raw extracts unchanged, plus a purchase date (orders) and a load time.

Daily orders are appended under their purchase-date partition; full extracts (items,
customers, products) replace the previous load. Empty input never writes: the daily job
and the full loads skip and report zero rows.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.timestamps import purchase_date
from layercake.operators.transforms import derive_date, filter_days
from layercake.plans import loaded_days
from layercake.plans.warehouse import INGESTED_AT, PURCHASE_DATE
from layercake.sources.tables import (
    Table,
    append_partitioned,
    guarded_write,
    overwrite_table,
    replace_partitions,
)


def now() -> datetime:
    """The current time as an aware UTC value, to share one load time across several writes."""
    return datetime.now(timezone.utc)


def load_time(at: datetime | None = None) -> Column:
    """One load time for a whole run: ``current_timestamp()`` is fixed once per query."""
    return F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()


def stamp_ingestion(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add ``_ingested_at``, the same value on every row of the run."""
    return df.withColumn(INGESTED_AT, load_time(at))


def land_orders(orders: DataFrame, at: datetime | None = None) -> DataFrame:
    """Raw orders with ``purchase_date`` read from the purchase time, and the load time."""
    return stamp_ingestion(derive_date(orders, "order_purchase_timestamp", PURCHASE_DATE), at)


def orders_of_days(orders: DataFrame, start: date, end: date, at: datetime | None = None) -> DataFrame:
    """Landed rows of purchase days ``start..end``; rows without a readable date never land."""
    return filter_days(land_orders(orders, at), PURCHASE_DATE, start, end)


def ingest_orders_day(spark: SparkSession, orders: DataFrame, table: Table, day: date,
                      at: datetime | None = None) -> int:
    """Append purchase day ``day`` to bronze orders; returns the rows appended.

    Running a day twice appends it twice (use :func:`replace_orders_day` to re-run one).
    An empty day writes nothing and does not create the table, but is recorded as loaded.
    """
    return ingest_orders_range(spark, orders, table, day, day, at)


def replace_orders_day(spark: SparkSession, orders: DataFrame, table: Table, day: date,
                       at: datetime | None = None) -> int:
    """Land ``day`` so that it replaces that day's partition; other days stay untouched."""
    return ingest_orders_range(spark, orders, table, day, day, at, replace=True)


def ingest_orders_range(spark: SparkSession, orders: DataFrame, table: Table, start: date, end: date,
                        at: datetime | None = None, replace: bool = False) -> int:
    """Land every purchase day of ``start..end`` in one partitioned write.

    Appends exactly what the daily job appends for each day of the range. With
    ``replace`` the days are written with dynamic partition overwrite instead, so a
    repeated run lands each day once. The range is recorded in :mod:`~layercake.plans.loaded_days`.
    """
    batch = orders_of_days(orders, start, end, at)
    write = replace_partitions if replace else append_partitioned
    written = guarded_write(batch, lambda df: write(df, table), on_empty="skip")
    loaded_days.note(spark, table, [(start, end)])
    return written


def ingest_full(spark: SparkSession, extract: DataFrame, table: Table, at: datetime | None = None) -> int:
    """Full load of an extract into a bronze table, replacing the previous load.

    Every row lands once per occurrence with its values unchanged. An empty extract is
    skipped (returns 0) and the previous load stays in place.
    """
    return guarded_write(stamp_ingestion(extract, at), lambda df: overwrite_table(df, table), on_empty="skip")


def reject_reason(orders: DataFrame) -> Column:
    """First failed landing check of a raw order row, or null when it passes.

    Checks in order: ``null_order_id``, ``null_customer_id``, ``bad_purchase_time`` (the
    purchase time does not read as a real instant). Blank ids pass.
    """
    return (F.when(F.col("order_id").isNull(), F.lit("null_order_id"))
            .when(F.col("customer_id").isNull(), F.lit("null_customer_id"))
            .when(purchase_date("order_purchase_timestamp").isNull(), F.lit("bad_purchase_time")))


def validate_orders(orders: DataFrame) -> DataFrame:
    """Every raw order row with ``reject_reason`` (null for accepted rows)."""
    return orders.withColumn("reject_reason", reject_reason(orders))


def quarantine_orders(spark: SparkSession, orders: DataFrame, quarantine: Table) -> DataFrame:
    """Append rejected rows with their reason to the quarantine table; return accepted rows."""
    checked = validate_orders(orders)
    rejected = checked.where(F.col("reject_reason").isNotNull())
    guarded_write(rejected, lambda df: df.write.mode("append").parquet(quarantine.path), on_empty="skip")
    return checked.where(F.col("reject_reason").isNull()).drop("reject_reason")
