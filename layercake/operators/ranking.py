"""Ranks without pulling a whole table through one task.

``rank = 1 + number of rows with a greater value`` (ties share a rank, null values rank
last). A window over the whole table would sort everything in a single task; instead:

* :func:`top_k_with_ties` finds the k-th greatest value with a distributed top-k
  (each task keeps k rows), keeps rows at or above it, and ranks them with a table of at
  most k distinct values;
* :func:`global_rank` ranks every row: the distinct values are cut into ranges at
  approximate quantiles, each range is ranked by a window partitioned by range, and
  per-range offsets (one number per range) turn local ranks into global ones.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rank_map(pairs: list[tuple[object, int]]):
    """Map value -> rank, from (value, count) pairs sorted by value descending."""
    ranks, seen = {}, 0
    for value, n in pairs:
        ranks[value] = seen + 1
        seen += n
    return ranks, seen


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by ``value`` (descending, nulls last) is at most ``k``."""
    top = [r[0] for r in df.select(value).orderBy(F.col(value).desc_nulls_last()).limit(k).collect()]
    if not top:
        return df.withColumn(rank_col, F.lit(None).cast("int")).limit(0)
    non_null = [v for v in top if v is not None]
    floor = min(non_null) if non_null else None
    # At most k distinct values lie at or above the k-th greatest one.
    cond = F.col(value) >= F.lit(floor) if floor is not None else F.lit(False)
    if len(non_null) < len(top):
        cond = cond | F.col(value).isNull()
    kept = df.where(cond)
    counts = sorted(((r[0], r[1]) for r in kept.groupBy(value).count().collect()),
                    key=lambda p: (p[0] is None, -p[0] if p[0] is not None else 0))
    ranks, _ = _rank_map(counts)
    expr = None
    for v, r in ranks.items():
        term = (F.col(value).isNull() if v is None else F.col(value) == F.lit(v))
        expr = F.when(term, F.lit(r)) if expr is None else expr.when(term, F.lit(r))
    return kept.withColumn(rank_col, expr.cast("int"))


def global_rank(df: DataFrame, value: str, rank_col: str = "rank", ranges: int = 64) -> DataFrame:
    """Every row with its rank by ``value`` (descending, nulls last)."""
    freq = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    qs = [i / ranges for i in range(1, ranges)]
    cuts_row = freq.where(F.col(value).isNotNull()).agg(
        F.percentile_approx(value, qs, 1000).alias("c")).first()
    cuts = sorted(set(cuts_row["c"] or []))
    # Range 0 holds the greatest values; nulls form the last range.
    rng = F.when(F.col(value).isNull(), F.lit(len(cuts) + 1)).otherwise(_range_index(value, cuts))
    ranged = freq.withColumn("_r", rng)
    totals = sorted((r[0], r[1]) for r in ranged.groupBy("_r").agg(F.sum("_n")).collect())
    offsets = dict(zip([t[0] for t in totals], [0] + list(accumulate(t[1] for t in totals))[:-1]))
    off = F.element_at(F.create_map(*[x for kv in offsets.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]),
                       F.col("_r"))
    w = Window.partitionBy("_r").orderBy(F.col(value).desc_nulls_last())
    local = F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    ranked = ranged.select(F.col(value).alias("_v"), (off + local + F.lit(1)).cast("int").alias(rank_col))
    return df.join(ranked, df[value].eqNullSafe(ranked["_v"]), "left").drop("_v")


def _range_index(value: str, cuts: list) -> Column:
    """Index of the value range, 0 for values above the greatest cut."""
    desc = sorted(cuts, reverse=True)
    expr = F.lit(len(desc))
    for i in reversed(range(len(desc))):
        expr = F.when(F.col(value) > F.lit(desc[i]), F.lit(i)).otherwise(expr)
    return expr
