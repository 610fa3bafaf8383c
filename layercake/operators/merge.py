"""Keyed upsert ("when matched update all, when not matched insert all") over Parquet.

Pure transforms (:func:`merge_rows`, :func:`merge_summary`) state the merge on DataFrames.
:func:`upsert_table` persists it: on a date-partitioned table only the partitions that receive
changed rows or lose a moved key are rewritten, and likewise the key-hash parts of other tables.

Merge contract:

* a key on both sides takes every source value, nulls included;
* a key only in the source is inserted, a key only in the target is kept;
* a null key never matches, so such a source row is inserted on every run;
* several source rows matching one target row is an error
  (:class:`MergeCardinalityError`); several source rows sharing a new key are all inserted;
* a row whose partition value changes moves and leaves no copy behind.

One writer per table is assumed: a reader running during a merge may see some rewritten
partitions before others.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from layercake.operators.lookup import BROADCAST_ROWS
from layercake.session import materialize
from layercake.sources.tables import (
    Table,
    clear_partitions,
    exists,
    in_parts,
    overwrite_table,
    replace_partitions,
    table_scan,
)


#: Most source rows whose keys are broadcast to find the target rows a merge touches. Broadcast keys
#: pass through the driver, in every batch of a stream anew.
MERGE_BROADCAST_KEYS = 100_000


class MergeCardinalityError(RuntimeError):
    """Several source rows match the same target row."""


def check_cardinality(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`MergeCardinalityError` if a target row would be matched twice.

    The source is checked first on its own: when no key repeats there (the usual case,
    since sources are deduplicated), the target is not read at all.
    """
    keys = list(keys)
    multi = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
    if multi.isEmpty():
        return
    bad = multi.join(target.select(*keys), keys, "left_semi").limit(5).collect()
    if bad:
        raise MergeCardinalityError(f"several source rows match one target row on {keys}: {bad}")


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target after the upsert: unmatched target rows plus every source row.

    Assumes the target is unique on ``keys`` (every table written by the jobs is); call
    :func:`check_cardinality` first to reject a source that repeats a matched key.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_summary(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> dict[str, int]:
    """Counts of one merge: source rows, updated, inserted and untouched target rows.

    A matched key counts as updated even when no value changes.
    """
    keys = list(keys)
    src = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    tgt = target.groupBy(*keys).agg(F.count(F.lit(1)).alias("_t"))
    both = src.join(tgt, keys, "full_outer")
    row = both.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("source_rows"),
        F.count_if(F.col("_n").isNotNull() & F.col("_t").isNotNull()).alias("updated"),
        F.coalesce(F.sum(F.when(F.col("_t").isNull(), F.col("_n"))), F.lit(0)).alias("inserted"),
        F.coalesce(F.sum(F.when(F.col("_n").isNull(), F.col("_t"))), F.lit(0)).alias("untouched"),
    ).first()
    return {k: int(row[k]) for k in ("source_rows", "updated", "inserted", "untouched")}


def changed_rows(target: DataFrame, source: DataFrame, keys: Sequence[str], ignore: Sequence[str] = (), newest: str | None = None) -> DataFrame:
    """Source rows that would change the target, with ``change``: ``inserted`` or ``updated``.

    A row counts as changed if any column but ``ignore`` differs, nulls being equal. With ``newest``
    a row is left out if the stored one has a greater value there. Both sides are unique on ``keys``.

    The source is computed once. The keys of a small one are broadcast to find the stored rows it
    touches; a large one is joined with the target directly.
    """
    if target.isEmpty():
        return source.withColumn("change", F.lit("inserted"))
    keys, compared = list(keys), F.struct(*[c for c in source.columns if c not in ignore])
    source = materialize(source)
    if source.limit(MERGE_BROADCAST_KEYS + 1).count() <= MERGE_BROADCAST_KEYS:
        target = target.join(F.broadcast(source.select(*keys)), keys, "left_semi")
    stored = target.select(*keys, compared.alias("_stored"))
    differs = ~compared.eqNullSafe(F.col("_stored"))
    if newest:
        differs &= F.col(newest) >= F.col(f"_stored.{newest}")
    return (source.join(stored, keys, "left").where(F.col("_stored").isNull() | differs)
            .select(*source.columns, F.when(F.col("_stored").isNull(), "inserted").otherwise("updated").alias("change")))


def delete_rows(spark: SparkSession, table: Table, ids: dict[str, DataFrame], where: Column | None = None) -> tuple[int, int]:
    """Delete every row whose value in one of the given columns is listed, or for which ``where`` is true; (deleted, kept) rows.

    ``ids`` maps a column of the table to a table with just that column. Nulls are never listed.
    Only partitions that hold such rows are rewritten, so deleting again leaves every file as it is.
    Lists short enough to broadcast need no shuffle: what is kept is written by the tasks that read it.
    """
    table = table.stored()
    marked = table_scan(spark, table).withColumn("_gone", F.lit(False) if where is None else F.coalesce(where, F.lit(False)))
    shuffled = False
    for column, listed in ids.items():
        listed = listed.select(column).where(F.col(column).isNotNull()).distinct()
        short = listed.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
        shuffled |= not short
        listed = (F.broadcast(listed) if short else listed).withColumn("_listed", F.lit(True))
        marked = marked.join(listed, column, "left").withColumn("_gone", F.col("_gone") | F.col("_listed").isNotNull()).drop("_listed")
    part = F.col(table.partition_by)
    counts = marked.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"), F.count_if("_gone").alias("gone")).collect()
    touched = [r for r in counts if r["gone"]]
    rest = [r["part"] for r in touched if r["gone"] < r["n"]]
    if rest:
        replace_partitions(marked.where(~F.col("_gone") & part.isin(rest)), table, rebalance=shuffled)
    clear_partitions(spark, table, [r["part"] for r in touched if r["gone"] == r["n"]])
    deleted = sum(r["gone"] for r in touched)
    return deleted, sum(r["n"] for r in counts) - deleted


def upsert_table(spark: SparkSession, source: DataFrame, table: Table, check: bool = True, keep_later: bool = False) -> dict:
    """Create the table from ``source`` on first use, else upsert ``source`` into it.

    Returns ``source_rows``, ``updated``, ``inserted`` and the rewritten partitions.
    An empty source is a no-op.

    A merge rewrites the partitions that receive a new or changed row and those that a moved row
    leaves: dates, or parts by key hash in a table without dates. A source row equal to the stored one counts as updated but
    causes no write, so merging the same rows again leaves every file as it is. One pass over
    the target's key and partition columns finds the partitions that hold source keys; only those
    are compared and merged. Just one row per partition reaches the driver.

    With ``keep_later`` a stored row stays if its partition date is later than that of the source
    row, so batches may come in any order of dates.
    """
    keys = list(table.keys)
    source = source.select(*table.columns)
    if not exists(spark, table):
        obs = Observation("created")
        metrics = [F.count(F.lit(1)).alias("n")]
        if table.partition_by:
            # One value per date: the partitions written, observed during the write.
            metrics.append(F.collect_set(table.partition_by).alias("days"))
        overwrite_table(source.observe(obs, *metrics), table)
        n = int(obs.get["n"])
        days = sorted(d for d in obs.get.get("days", []) if d is not None)
        return {"source_rows": n, "updated": 0, "inserted": n, "partitions": days}

    # The source is read several times (checks, affected dates, the merge): keep it for
    # the length of the merge instead of recomputing it.
    source = in_parts(source, table).persist()
    try:
        return _upsert_existing(spark, source, table.stored(), keys, check, keep_later)
    finally:
        source.unpersist()


def _upsert_existing(spark: SparkSession, source: DataFrame, table: Table, keys: list[str], check: bool, keep_later: bool) -> dict:
    target = table_scan(spark, table)
    if check:
        check_cardinality(target, source, keys)

    p = table.partition_by
    src_days = {r[0]: r[1] for r in source.groupBy(p).agg(F.count(F.lit(1))).collect()}
    n_src = sum(src_days.values())
    # Target rows holding a source key, from the key and date columns only. The keys of a daily
    # batch are few enough to broadcast, so the target is scanned without a shuffle.
    src_keys = source.select(*keys, F.col(p).alias("_new"))
    hits = target.select(*keys, p).join(F.broadcast(src_keys) if n_src <= MERGE_BROADCAST_KEYS else src_keys, keys)
    found = hits.groupBy(p).agg(F.count(F.lit(1)), F.count_if(F.col(p) > F.col("_new"))).collect()
    hit_days = {r[0]: r[1] for r in found}
    updated = sum(hit_days.values())
    if keep_later and any(r[2] for r in found):
        later = source.join(hits.where(F.col(p) > F.col("_new")).select(*keys), keys, "left_anti").persist()
        try:
            return _upsert_existing(spark, later, table, keys, False, False)
        finally:
            later.unpersist()

    def equal(days: list, value: Column) -> dict:
        """Per partition among ``days``, the source rows whose ``value`` is that of the stored row."""
        if not days:
            return {}
        old, new = (side.where(F.col(p).isin(days)).select(*keys, p, value.alias(name)) for side, name in ((target, "_old"), (source, "_new")))
        rows = old.join(new.drop(p), keys).where(F.col("_old").eqNullSafe(F.col("_new")))
        return {r[0]: r[1] for r in rows.groupBy(p).agg(F.count(F.lit(1))).collect()}

    # A partition stays as it is if it gets no new key and all its source rows equal the stored ones.
    # Most others show by their counts, or by hashes, so few whole rows are brought together.
    alike = equal([d for d, n in src_days.items() if n == hit_days.get(d)], F.xxhash64(*table.columns))
    same = equal([d for d, n in alike.items() if n == src_days[d]], F.struct(*table.columns))
    affected = sorted(d for d in hit_days.keys() | src_days.keys()
                      if src_days.get(d, 0) > same.get(d, 0) or hit_days.get(d, 0) > same.get(d, 0))
    if affected:
        here, obs = F.col(p).isin(affected), Observation("merged")
        merged = merge_rows(target.where(here), source.where(here), keys)
        replace_partitions(merged.observe(obs, F.collect_set(p).alias("days")), table)
        emptied = sorted(set(affected) - set(obs.get["days"]))
        if emptied:
            clear_partitions(spark, table, emptied)
    return {"source_rows": n_src, "updated": updated, "inserted": n_src - updated, "partitions": affected}
