"""The record of purchase days that bronze runs have loaded, beside the table they were loaded into.

Every run notes the range of days that it loaded whole, also when they held no orders. So a day
without orders differs from a day whose run never happened, and later jobs see what is new.
"""

from __future__ import annotations

from datetime import date, timedelta
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.plans.warehouse import LOADED_DAYS, PURCHASE_DATE
from layercake.sources.tables import Table, append_partitioned, table_scan


def record(table: Table) -> Table:
    """The table of day ranges loaded into ``table``."""
    return Table(f"{table.path}_loaded_days", LOADED_DAYS, (), None, f"{table.name}_loaded_days")


def last_run(spark: SparkSession, table: Table) -> int:
    """The number of the last recorded run, 0 before the first."""
    return table_scan(spark, record(table)).agg(F.max("run")).first()[0] or 0


def note(spark: SparkSession, table: Table, ranges: Iterable[tuple[date | None, date | None]]) -> int:
    """Record ranges of days, ends included, as loaded by one run; returns its number."""
    run = last_run(spark, table) + 1
    rows = spark.createDataFrame([(first, last, run) for first, last in ranges], LOADED_DAYS)
    append_partitioned(rows.coalesce(1), record(table))
    return run


def ranges_of(days: Iterable[date]) -> list[tuple[date, date]]:
    """Days in order, joined to ranges without gaps."""
    found: list[tuple[date, date]] = []
    for day in sorted(set(days)):
        if found and day - found[-1][1] == timedelta(days=1):
            found[-1] = (found[-1][0], day)
        else:
            found.append((day, day))
    return found


def within(ranges: Iterable[tuple[date | None, date | None]], column: str = PURCHASE_DATE) -> Column:
    """Whether a date lies in one of the ranges; never for a null date."""
    inside = F.lit(False)
    for first, last in ranges:
        here = F.col(column).isNotNull()
        here &= F.col(column) >= F.lit(first) if first else F.lit(True)
        here &= F.col(column) <= F.lit(last) if last else F.lit(True)
        inside |= here
    return inside


def loaded_after(spark: SparkSession, table: Table, run: int) -> Column:
    """Whether a purchase date was loaded by a run after ``run``. One row per range reaches the driver."""
    later = table_scan(spark, record(table)).where(F.col("run") > run).select("first_day", "last_day").distinct()
    return within(map(tuple, later.collect()))


def calendar(spark: SparkSession, table: Table, start: date, end: date) -> DataFrame:
    """Every day of ``start..end`` with the first ``run`` that loaded it, null if none did."""
    loaded = table_scan(spark, record(table)).select(
        F.greatest("first_day", F.lit(start)).alias("first"), F.least("last_day", F.lit(end)).alias("last"), "run").where("first <= last")
    runs = loaded.select(F.explode(F.sequence("first", "last")).alias(PURCHASE_DATE), "run").groupBy(PURCHASE_DATE).agg(F.min("run").alias("run"))
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(PURCHASE_DATE)).join(runs, PURCHASE_DATE, "left")


def missed(spark: SparkSession, table: Table, start: date, end: date) -> list[date]:
    """Days of ``start..end`` that no run has loaded, in order."""
    return sorted(r[0] for r in calendar(spark, table, start, end).where("run is null").select(PURCHASE_DATE).collect())
