"""Weekly account batches applied as keyed upserts, with every version kept.

Each batch of the account feed is an upsert on ``account_id``: the batch's row replaces
the stored row wholesale (nulls included), new ids are inserted and nothing is deleted.
Within one batch an account keeps a single row: greatest ``changed_at``, then greater
``status``, then greater ``name``, nulls lowest. Version ``v`` is the table after batches
``0..v``.

Batches are committed to a history partitioned by version, so any version can be read
and later commits never change an earlier answer. Merge statistics and cardinality checks
are computed from each account's first batch, without replaying the merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.operators import history
from layercake.sources.tables import Table

KEY = "account_id"
COLUMNS = ("account_id", "name", "status")


def batch_rows(feed: DataFrame) -> DataFrame:
    """One row per (batch, account): the row that batch's upsert applies."""
    best = feed.groupBy("batch_no", KEY).agg(F.max(F.struct("changed_at", "status", "name")).alias("_b"))
    return best.select("batch_no", KEY, F.col("_b.name").alias("name"), F.col("_b.status").alias("status"))


def commit_batches(feed: DataFrame, path: str) -> None:
    """Commit every batch of the feed as its own version of the account history."""
    history.commit_all(batch_rows(feed).select(*COLUMNS, "batch_no"), "batch_no", path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch_no")


def trim_history(spark: SparkSession, path: str, keep: int = 10) -> int:
    """Keep only the last ``keep`` versions of the account history; returns how many were dropped."""
    hist = read_history(spark, path)
    lo, hi = history.version_range(hist)
    first = max(lo, hi - keep + 1)
    return history.trim(spark, Table(path, hist.schema, (KEY,), history.VERSION, "accounts"), first)


def status_counts(hist: DataFrame) -> DataFrame:
    """Accounts of each status at every kept version, from one pass over the history."""
    _, hi = history.version_range(hist)
    following = F.lead(history.VERSION).over(Window.partitionBy(KEY).orderBy(history.VERSION))
    held = hist.select("status", F.col(history.VERSION).alias("first"), (F.coalesce(following, F.lit(hi + 1)) - 1).alias("last"))
    spans = held.groupBy("status", "first", "last").agg(F.count(F.lit(1)).alias("n"))
    return (spans.select("status", "n", F.explode(F.sequence("first", "last")).alias("version"))
            .groupBy("version", "status").agg(F.sum("n").alias("n_accounts")))


def as_of(hist: DataFrame, version: int) -> DataFrame:
    """The account table at ``version``; an uncommitted version raises."""
    return history.as_of(hist, [KEY], version, strict_upper=True).select(*COLUMNS)


def current(hist: DataFrame) -> DataFrame:
    """The account table at its latest version."""
    _, hi = history.version_range(hist)
    return as_of(hist, hi)


def version_diff(hist: DataFrame, a: int, b: int) -> DataFrame:
    """Accounts inserted or changed between versions ``a < b``, with old and new values.

    Values compare exactly and null-safe; unchanged accounts are absent.
    """
    if not a < b:
        raise ValueError("version_diff needs a < b")
    old = as_of(hist, a).select(KEY, F.col("name").alias("old_name"), F.col("status").alias("old_status"))
    new = as_of(hist, b).select(KEY, F.col("name").alias("new_name"), F.col("status").alias("new_status"))
    j = new.join(old.withColumn("_old", F.lit(True)), KEY, "left")
    changed = ~(F.col("old_name").eqNullSafe(F.col("new_name")) & F.col("old_status").eqNullSafe(F.col("new_status")))
    return (j.where(F.col("_old").isNull() | changed)
            .select(KEY, F.when(F.col("_old").isNull(), "inserted").otherwise("updated").alias("change"),
                    "old_name", "old_status", "new_name", "new_status"))


def status_periods(feed: DataFrame) -> DataFrame:
    """Each account's name and status with the versions from and to which they held.

    A period ends with the version before the next change; the current one has no end. A batch
    row that changes nothing starts no period.
    """
    by_batch = Window.partitionBy(KEY).orderBy("batch_no")
    values = F.struct("name", "status")
    changes = batch_rows(feed).withColumn("_before", F.lag(values).over(by_batch)).where(~F.col("_before").eqNullSafe(values))
    return changes.select(KEY, F.col("batch_no").alias("from_version"), (F.lead("batch_no").over(by_batch) - 1).alias("to_version"), "name", "status")


def _first_batch(feed: DataFrame) -> DataFrame:
    return feed.groupBy(KEY).agg(F.min("batch_no").alias("_first"))


def merge_summary(feed: DataFrame) -> DataFrame:
    """Per batch: source rows, merged accounts, updated, inserted, untouched, size after.

    A matched account counts as updated even if its values do not change.
    """
    per_acct = feed.groupBy("batch_no", KEY).agg(F.count(F.lit(1)).alias("_rows"))
    j = per_acct.join(_first_batch(feed), KEY)
    per_batch = j.groupBy("batch_no").agg(
        F.sum("_rows").alias("source_rows"),
        F.count(F.lit(1)).alias("merged_rows"),
        F.count_if(F.col("_first") < F.col("batch_no")).alias("updated"),
    )
    # One row per batch: the running sum runs over the batch numbers only.
    w = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per_batch.withColumn("inserted", F.col("merged_rows") - F.col("updated"))
    out = out.withColumn("total_after", F.sum("inserted").over(w).cast("long"))
    return out.select(
        F.col("batch_no").cast("int").alias("batch_no"), F.col("source_rows").cast("long").alias("source_rows"),
        "merged_rows", "updated", "inserted",
        (F.col("total_after") - F.col("inserted") - F.col("updated")).alias("untouched"),
        "total_after")


def cardinality_violations(feed: DataFrame) -> DataFrame:
    """Batch rows that would fail a keyed merge: an existing account repeated in one batch."""
    per = feed.groupBy("batch_no", KEY).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows >= 2")
    return (per.join(_first_batch(feed), KEY).where(F.col("_first") < F.col("batch_no"))
            .select("batch_no", KEY, "n_rows"))
