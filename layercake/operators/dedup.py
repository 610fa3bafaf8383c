"""Key cleaning and deterministic deduplication."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop a row when any listed column is null; blank text counts as present."""
    cond = None
    for c in required:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond) if cond is not None else df


def latest_per_key(df: DataFrame, keys: Sequence[str], first: Sequence[str] = ("extracted_at",)) -> DataFrame:
    """Keep the latest whole row per key.

    The latest row has the greatest values of ``first``, then of the remaining columns in
    table order, with nulls lowest. Two rows equal on all of them are identical, so the
    survivor is always fully determined.

    This is a ``max`` over a struct of the ordering columns, a plain aggregate: every map
    task reduces its share of a key to one row before the shuffle, so a key that holds a
    large share of all rows (a re-delivered file, a hot id) costs one row per task on the
    wire instead of all its rows in one reducer.
    """
    keys = list(keys)
    order = list(first) + [c for c in df.columns if c not in keys and c not in first]
    best = df.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_latest"))
    return best.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in order]).select(*df.columns)
