"""Silver: cleaned, keyed tables.

Rules shared by every Silver table:

* a row needs all its key columns (orders also need ``customer_id`` and a purchase date);
  blank text counts as present;
* one row per key survives, the latest: greatest ``extracted_at``, then greater values of
  the other columns in table order, nulls lowest;
* orders keep, per ``order_id``, the latest row among those of its greatest purchase date,
  which is what upserting the purchase days in date order leaves behind.
"""

from __future__ import annotations

import logging
from datetime import date
from typing import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.operators import change_log, history
from layercake.operators.dedup import drop_null_keys, latest_per_key
from layercake.operators.merge import upsert_table
from layercake.plans.warehouse import INGESTED_AT, PURCHASE_DATE, Warehouse
from layercake.sources.tables import (
    Table,
    exists,
    guarded_write,
    EmptyBatchError,
    overwrite_table,
    partition_scan,
    replace_partitions,
    table_scan,
)
from layercake.plans import bronze, loaded_days

log = logging.getLogger(__name__)

ORDER_REQUIRED = ("order_id", "customer_id")

#: One row per finished backfill chunk (inclusive day range).
PROGRESS = T.StructType([T.StructField("first_day", T.DateType()), T.StructField("last_day", T.DateType())])


def valid_orders(landed: DataFrame) -> DataFrame:
    """Landed order rows that may reach Silver: order, customer and purchase date present."""
    return drop_null_keys(landed, (*ORDER_REQUIRED, PURCHASE_DATE))


def latest_orders(landed: DataFrame) -> DataFrame:
    """Silver orders from landed rows: per order, latest row of its greatest purchase date."""
    return latest_per_key(valid_orders(landed), ["order_id"], first=(PURCHASE_DATE, "extracted_at"))


def daily_batches(landed: DataFrame) -> DataFrame:
    """The upsert batch of every day: latest valid row per (order, purchase day)."""
    return latest_per_key(valid_orders(landed), ["order_id", PURCHASE_DATE])


def commit_orders(spark: SparkSession, wh: Warehouse, rows: DataFrame) -> None:
    """Keep upserted order rows as versions of silver orders, each under its purchase day."""
    history.merge_versions(spark, rows.withColumn(history.VERSION, F.col(PURCHASE_DATE)), wh.silver_orders_versions)


def keeps_history(spark: SparkSession, wh: Warehouse, start: bool = False) -> bool:
    """Whether upserts into silver orders are kept as versions; ``start`` begins that.

    Every job that writes silver orders asks this before its upsert, so a history once begun
    stays complete. Rows that silver held before are committed first; of an order that had
    moved by then only the last purchase day is known.
    """
    if exists(spark, wh.silver_orders_versions):
        return True
    if start and exists(spark, wh.silver_orders):
        commit_orders(spark, wh, table_scan(spark, wh.silver_orders))
    return start


def apply_orders(spark: SparkSession, wh: Warehouse, batch: DataFrame) -> dict:
    """Upsert order rows into silver orders; a stored row of a later purchase day stays.

    Every job that writes silver orders comes through here, so days may be loaded in any order.
    Once a change log was begun, the run is committed to it as one version. ``batch`` has one row per order.
    """
    if change_log.begun(spark, wh.order_changes):
        return change_log.apply(spark, batch, wh.silver_orders, wh.order_changes, ignore=[INGESTED_AT], newest=PURCHASE_DATE)
    return upsert_table(spark, batch, wh.silver_orders, check=False, keep_later=True)


def upsert_landed(spark: SparkSession, wh: Warehouse, landed: DataFrame, commit_history: bool = False) -> dict:
    """Upsert landed rows of any purchase days into silver orders, and keep each day's batch if a history is kept."""
    kept = keeps_history(spark, wh, commit_history)
    merged = apply_orders(spark, wh, latest_orders(landed))
    if kept:
        commit_orders(spark, wh, daily_batches(landed))
    return merged


def clean_latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with all keys present, reduced to the latest row per key."""
    return latest_per_key(drop_null_keys(df, keys), keys)


def upsert_orders_day(spark: SparkSession, wh: Warehouse, day: date, commit_history: bool = False) -> dict:
    """Clean bronze day ``day`` and upsert it into silver orders.

    Reads only the day's bronze partition. A source row replaces the stored row of its
    order wholesale and moves to ``day``'s partition. An empty or missing day is a no-op.
    With ``commit_history``, or once a history exists, the batch is also kept as version ``day``.
    """
    day_rows = drop_null_keys(partition_scan(spark, wh.bronze_orders, day), ORDER_REQUIRED)
    if day_rows.isEmpty():
        return {"source_rows": 0, "updated": 0, "inserted": 0, "partitions": []}
    batch = latest_per_key(day_rows, ["order_id"])
    kept = keeps_history(spark, wh, commit_history)
    result = apply_orders(spark, wh, batch)
    if kept:
        commit_orders(spark, wh, batch)
    return result


def backfill_orders(spark: SparkSession, orders: DataFrame, wh: Warehouse, start: date, end: date,
                    at=None, replace_bronze: bool = False, commit_history: bool = False) -> dict:
    """Load purchase days ``start..end`` into bronze and silver orders in one pass.

    Bronze gains each day exactly as the daily job would land it (one partitioned
    write). Silver receives one upsert of the range's latest row per order, which equals
    upserting the days one after another in date order. With ``commit_history``, or once a
    history exists, every day's batch is also kept as that day's version.
    """
    at = at or bronze.now()
    n_bronze = bronze.ingest_orders_range(spark, orders, wh.bronze_orders, start, end, at, replace=replace_bronze)
    if n_bronze == 0:
        return {"bronze_rows": 0, "source_rows": 0, "updated": 0, "inserted": 0}
    # The rows bronze just received, recomputed from the extract with the same load time
    # rather than listed and read back from hundreds of date folders.
    landed = bronze.orders_of_days(orders, start, end, at)
    merged = upsert_landed(spark, wh, landed, commit_history)
    return {"bronze_rows": n_bronze, **{k: merged[k] for k in ("source_rows", "updated", "inserted")}}


def load_orders_days(spark: SparkSession, orders: DataFrame, wh: Warehouse, days: Sequence[date]) -> int:
    """Load the given purchase days into bronze and silver orders in one pass; returns the run's number.

    The days replace what bronze held of them. They are recorded as loaded once silver has them
    too, so a run that stops midway can be repeated.
    """
    landed = bronze.land_orders(orders, bronze.now()).where(F.col(PURCHASE_DATE).isin(list(days)))
    if guarded_write(landed, lambda df: replace_partitions(df, wh.bronze_orders)):
        upsert_landed(spark, wh, landed)
    return loaded_days.note(spark, wh.bronze_orders, loaded_days.ranges_of(days))


def catch_up_orders(spark: SparkSession, orders: DataFrame, wh: Warehouse, start: date, end: date) -> list[date]:
    """Load those purchase days of ``start..end`` that no run has loaded yet; returns them.

    A day that was run but had no orders isn't loaded again. Later days may be in silver already:
    their rows stay.
    """
    days = loaded_days.missed(spark, wh.bronze_orders, start, end)
    if days:
        load_orders_days(spark, orders, wh, days)
    return days


def refresh_full(spark: SparkSession, source: Table, target: Table, check: Column | None = None) -> int:
    """Clean a bronze full load on the target's keys and replace the silver table.

    An empty cleaned result fails the run (:class:`EmptyBatchError`), and so does a row for which
    ``check`` isn't true; both leave the previous silver table as it was.
    """
    rows = table_scan(spark, source)
    keyed = drop_null_keys(rows, target.keys)
    latest = latest_per_key(keyed, target.keys)
    if check is not None:
        latest = checked(latest, check, target.keys[0])
    return guarded_write(latest, lambda df: overwrite_table(df, target), on_empty="fail", probe=keyed)


def checked(rows: DataFrame, check: Column, column: str) -> DataFrame:
    """The rows unchanged; reading ``column`` of one for which ``check`` isn't true raises an error."""
    broken = F.raise_error(F.concat(F.lit(f"row check failed for {column} "), F.coalesce(F.col(column).cast("string"), F.lit("null"))))
    return rows.withColumn(column, F.when(check, F.col(column)).otherwise(broken.cast(rows.schema[column].dataType)))


def resumable_backfill(spark: SparkSession, orders: DataFrame, wh: Warehouse, start: date, end: date,
                       chunk_days: int = 31, at=None,
                       after_bronze: Callable[[date, date], None] | None = None) -> list[tuple[date, date]]:
    """Backfill ``start..end`` in chunks of days, recording each finished chunk.

    One write lands all days still open in bronze, replacing what they held, so the extract is
    read equally often for any number of chunks. Each chunk then upserts its bronze days into
    silver (idempotent) and is added to a progress table. A restarted run resumes at the first
    day not yet recorded. ``after_bronze`` is called before the silver step of each chunk (hook
    for monitoring or for interrupting a run). Returns the chunks run.
    """
    at = at or bronze.now()
    done_until = _completed_until(spark, wh.backfill_progress, start)
    first = start if done_until is None else max(start, date.fromordinal(done_until.toordinal() + 1))
    ran = []
    day = first
    if day <= end:
        bronze.ingest_orders_range(spark, orders, wh.bronze_orders, day, end, at, replace=True)
    while day <= end:
        last = min(end, date.fromordinal(day.toordinal() + chunk_days - 1))
        if after_bronze is not None:
            after_bronze(day, last)
        landed = table_scan(spark, wh.bronze_orders).where(F.col(PURCHASE_DATE).between(F.lit(day), F.lit(last)))
        if not landed.isEmpty():
            upsert_landed(spark, wh, landed)
        (spark.createDataFrame([(day, last)], PROGRESS)
         .write.mode("append").parquet(wh.backfill_progress))
        ran.append((day, last))
        day = date.fromordinal(last.toordinal() + 1)
    return ran


def _completed_until(spark: SparkSession, path: str, start: date) -> date | None:
    """Last day of the contiguous run of recorded chunks from ``start``, if any."""
    if not exists(spark, Table(path, PROGRESS)):
        return None
    chunks = sorted((r[0], r[1]) for r in spark.read.schema(PROGRESS).parquet(path).collect())
    until = None
    expect = start
    for a, b in chunks:
        if a == expect:
            until, expect = b, date.fromordinal(b.toordinal() + 1)
    return until


#: Full-load extracts: landing table, bronze table and silver table of each.
FULL_LOADS = {
    "customers": ("landing_customers", "bronze_customers", "silver_customers"),
    "products": ("landing_products", "bronze_products", "silver_products"),
    "items": ("landing_order_items", "bronze_items", "silver_items"),
}


def refresh_full_load(spark: SparkSession, extract: DataFrame, wh: Warehouse, which: str, check: Column | None = None) -> tuple[int, int]:
    """Land one full extract in bronze and refresh its silver table; (bronze rows, silver rows).

    An empty extract is skipped (0 bronze rows): both tables keep their previous load, if any,
    and the rows that silver has are reported.
    """
    _, b, s = FULL_LOADS[which]
    n_bronze = bronze.ingest_full(spark, extract, getattr(wh, b))
    silver = getattr(wh, s)
    n_silver = refresh_full(spark, getattr(wh, b), silver, check) if n_bronze else table_scan(spark, silver).count()
    return n_bronze, n_silver


def refresh_full_loads(spark: SparkSession, extracts: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Refresh every given full-load extract, then report bronze and silver rows per table."""
    rows = [(name, *refresh_full_load(spark, df, wh, name)) for name, df in extracts.items()]
    return spark.createDataFrame(rows, "table_name string, bronze_rows bigint, silver_rows bigint")


def refresh_each_full_load(spark: SparkSession, extracts: dict[str, DataFrame], wh: Warehouse, checks: dict[str, Column] | None = None) -> DataFrame:
    """Refresh every given full-load extract even if others fail; report each table.

    ``checks`` gives a condition that all silver rows of a table must meet while they are written.
    Returns ``table_name``, ``renewed``, the rows that silver has now and the first line of the
    ``error`` that stopped a table's refresh. Such a table keeps its previous rows in silver, and
    running the refresh again renews it.
    """
    report = []
    for name, extract in extracts.items():
        error = None
        try:
            n_bronze, n_silver = refresh_full_load(spark, extract, wh, name, (checks or {}).get(name))
        except (PySparkException, EmptyBatchError) as failure:
            log.exception("the refresh of %s failed", name)
            error, n_bronze = str(failure).partition("\n")[0], 0
            n_silver = table_scan(spark, getattr(wh, FULL_LOADS[name][2])).count()
        report.append((name, n_bronze > 0, n_silver, error))
    return spark.createDataFrame(report, "table_name string, renewed boolean, silver_rows bigint, error string")
