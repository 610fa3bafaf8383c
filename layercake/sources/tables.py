"""Keyed Parquet tables: description, scans and the writes the layer jobs use.

A table is a Parquet folder plus the facts a job needs about it: its key columns, an
optional date partition column and its schema. Keys are a convention enforced by the
jobs, never a stored constraint.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date
from typing import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: The partition column of a table without a date partition: one value, or one per key hash. Spark
#: stages a replaced partition and swaps it in when the job commits, so rows stay readable until then.
LOAD = "_load"

#: Most columns of these tables are ids and texts, which Spark's default codec leaves nearly as large as they are.
COMPRESSION = "zstd"


class EmptyBatchError(RuntimeError):
    """Raised when a job that must not write an empty result is given one."""


@dataclass(frozen=True)
class Table:
    """Where a table lives and how it is keyed and partitioned.

    A table without a date partition may be split into ``parts`` by the hash of its key, so that a
    merge rewrites only the parts that change. The number may change later: rows move when merged.
    """

    path: str
    schema: T.StructType
    keys: tuple[str, ...] = ()
    partition_by: str | None = None
    name: str = field(default="")
    parts: int = 1

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def at(self, path: str) -> "Table":
        """The same table description at another path."""
        return replace(self, path=path)

    def stored(self) -> "Table":
        """The table with the partition column that its files lie under, which :func:`in_parts` fills."""
        if self.partition_by:
            return self
        return replace(self, schema=T.StructType([*self.schema.fields, T.StructField(LOAD, T.IntegerType())]), partition_by=LOAD)


def exists(spark: SparkSession, table: Table) -> bool:
    """True once the table has been written at least once.

    Asks for the table's folder alone: reading the table would list every partition first.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table.path)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def table_scan(spark: SparkSession, table: Table) -> DataFrame:
    """Current rows of a table, columns in the declared order.

    A table never written reads as empty with the declared schema, so a first run of an
    incremental job sees an empty target instead of failing.
    """
    if not exists(spark, table):
        return spark.createDataFrame([], table.schema)
    return spark.read.schema(table.schema).parquet(table.path).select(*table.columns)


def partition_scan(spark: SparkSession, table: Table, day: date) -> DataFrame:
    """One date partition of a table, reading (and listing) only that partition's folder.

    A missing partition reads as empty. Reading the whole table with a filter on the
    partition column prunes the same folders, but lists every partition first.
    """
    p = table.partition_by
    folder = Table(f"{table.path}/{p}={day.isoformat()}", table.schema)
    if not exists(spark, folder):
        return spark.createDataFrame([], table.schema)
    rows = spark.read.schema(table.schema).option("basePath", table.path).parquet(folder.path)
    return rows.where(F.col(p) == F.lit(day)).select(*table.columns)


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns by name, in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema.fields])


def in_parts(df: DataFrame, table: Table) -> DataFrame:
    """Rows of a table with the partition that each is written to."""
    if table.partition_by:
        return df
    part: Column = F.pmod(F.xxhash64(*table.keys), F.lit(table.parts)).cast("int") if table.parts > 1 else F.lit(0)
    return df.withColumn(LOAD, part)


def _writer(df: DataFrame, table: Table, rebalance: bool = True):
    if rebalance and (table.partition_by != LOAD or table.parts > 1):
        # Rebalance on the partition column: adaptive execution then splits a large date
        # over several tasks and packs small dates together, so each date gets few files.
        df = df.hint("rebalance", table.partition_by)
    return df.write.option("compression", COMPRESSION).partitionBy(table.partition_by)


def overwrite_table(df: DataFrame, table: Table) -> None:
    """Full load: replace every row of the table.

    The old rows stay readable until the new ones are complete, also when the write fails, and
    ``df`` may read from the table. An empty ``df`` replaces nothing in a table of a single
    partition; use :func:`guarded_write` to report or refuse it.
    """
    rows, stored = in_parts(conform(df, table), table), table.stored()
    if not table.partition_by and table.parts == 1:
        _writer(rows, stored).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table.path)
        return
    p = stored.partition_by
    old = {r[0] for r in table_scan(df.sparkSession, stored).select(p).distinct().collect()}  # one value per partition
    if old:
        obs = Observation("replaced")
        replace_partitions(rows.observe(obs, F.collect_set(p).alias("parts")), stored)
        clear_partitions(df.sparkSession, stored, sorted(old - set(obs.get["parts"])))
    else:
        _writer(rows, stored).mode("overwrite").parquet(table.path)


def append_partitioned(df: DataFrame, table: Table) -> None:
    """Append rows under their partitions; existing rows stay."""
    _writer(in_parts(conform(df, table), table), table.stored()).mode("append").parquet(table.path)


def replace_partitions(df: DataFrame, table: Table, rebalance: bool = True) -> None:
    """Replace exactly the partitions present in ``df``; others are untouched.

    Uses dynamic partition overwrite, which stages the new files and swaps folders at
    commit, so ``df`` may itself read from the table. Without ``rebalance`` rows are written where
    they are, for those that come straight from the table's own files.
    """
    (_writer(conform(df, table), table, rebalance)
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table.path))


def clear_partitions(spark: SparkSession, table: Table, days: Iterable[date | int]) -> None:
    """Leave the given partitions with no rows (a moved key emptied them)."""
    data_schema = T.StructType([f for f in table.schema.fields if f.name != table.partition_by])
    empty = spark.createDataFrame([], data_schema)
    for day in days:
        empty.write.mode("overwrite").parquet(f"{table.path}/{table.partition_by}={day}")


def guarded_write(df: DataFrame, write, on_empty: str = "skip", probe: DataFrame | None = None) -> int:
    """Write ``df`` with ``write(df)`` unless it is empty; return the rows written.

    Emptiness is tested on ``probe`` (default ``df``) with ``isEmpty()``, which stops at
    the first row; pass a cheap frame that is empty exactly when ``df`` is, such as the
    filtered input of an aggregation. ``on_empty='skip'`` leaves the table as it was and
    returns 0; ``'fail'`` raises :class:`EmptyBatchError`. The rows are counted by an
    observation during the write, so the data is not read a second time for the count.
    """
    if (probe if probe is not None else df).isEmpty():
        if on_empty == "fail":
            raise EmptyBatchError("refusing to write an empty result")
        return 0
    obs = Observation("written")
    write(df.observe(obs, F.count(F.lit(1)).alias("n")))
    return int(obs.get["n"])
