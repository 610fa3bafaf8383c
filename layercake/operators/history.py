"""Kept versions of a keyed table, readable as of any committed version.

Every commit appends its upsert batch (one row per key) to a history table partitioned
by ``_version``. The table as of version ``v`` is then the latest batch row of each key
among versions ``<= v``. A commit never rewrites an earlier version's files, so the answer
for ``v`` cannot change when later versions are committed. Trimming folds the oldest versions
into one full copy, from which later ones are read.
"""

from __future__ import annotations

from typing import Any, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators.dedup import latest_per_key
from layercake.operators.merge import merge_rows
from layercake.sources.tables import Table, clear_partitions, exists, replace_partitions, table_scan

VERSION = "_version"


class UnknownVersionError(LookupError):
    """The requested version was never committed."""


def commit(batch: DataFrame, version: Any, path: str) -> None:
    """Write one upsert batch as ``version`` of the history at ``path``; the same version again replaces it."""
    (batch.withColumn(VERSION, F.lit(version))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(VERSION).parquet(path))


def commit_all(batches: DataFrame, version_col: str, path: str) -> None:
    """Append many batches at once, one version per distinct ``version_col`` value.

    Equivalent to committing them one after another, in one partitioned write.
    """
    (batches.withColumn(VERSION, F.col(version_col))
     .hint("rebalance", VERSION)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(VERSION).parquet(path))


def merge_versions(spark: SparkSession, batches: DataFrame, table: Table) -> None:
    """Merge rows into the versions that their ``_version`` names.

    Within a version a row replaces the earlier one of its key and other keys stay, as in the
    table whose history this is. Only the versions named are read and rewritten.
    """
    batches = batches.select(*table.columns)
    if exists(spark, table):
        named = [r[0] for r in batches.select(VERSION).distinct().collect()]  # one value per version
        batches = merge_rows(table_scan(spark, table).where(F.col(VERSION).isin(named)), batches, table.keys)
    replace_partitions(batches, table)


def trim(spark: SparkSession, table: Table, first: Any) -> int:
    """Drop all versions before ``first`` from storage; returns how many held rows.

    Version ``first`` becomes a full copy of the table as it stood then, so it and every later
    version read as before, while rows that none of them shows are gone. The copy is complete
    before anything is dropped, so a trim that stops midway can be repeated.
    """
    rows = table_scan(spark, table)
    dropped = [r[0] for r in rows.where(F.col(VERSION) < F.lit(first)).select(VERSION).distinct().collect()]  # one value per version
    if dropped:
        keys = [k for k in table.keys if k != VERSION]
        replace_partitions(as_of(rows, keys, first).withColumn(VERSION, F.lit(first)), table)
        clear_partitions(spark, table, dropped)
    return len(dropped)


def version_range(history: DataFrame) -> tuple[Any, Any]:
    """Smallest and greatest committed version (two values reach the driver)."""
    row = history.agg(F.min(VERSION).alias("lo"), F.max(VERSION).alias("hi")).first()
    return row["lo"], row["hi"]


def as_of(history: DataFrame, keys: Sequence[str], version: Any, strict_upper: bool = True) -> DataFrame:
    """The keyed table as it stood after ``version`` was committed.

    A version before the first commit is an error; so is one after the last commit when
    ``strict_upper`` (integer versions), while a later date-like version reads the last
    commit at or before it when ``strict_upper`` is false.
    """
    lo, hi = version_range(history)
    if lo is None or version < lo or (strict_upper and version > hi):
        raise UnknownVersionError(f"version {version!r} not in committed range [{lo!r}, {hi!r}]")
    data = [c for c in history.columns if c != VERSION]
    upto = history.where(F.col(VERSION) <= F.lit(version))
    latest = latest_per_key(upto.select(*keys, VERSION, *[c for c in data if c not in keys]), keys, first=(VERSION,))
    return latest.select(*data)
