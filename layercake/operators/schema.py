"""Casting a new batch to an existing table's schema, failing on values that do not fit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatchError(ValueError):
    """A batch column is missing or holds values that do not fit the target type."""


def cast_to_schema(batch: DataFrame, target: T.StructType) -> DataFrame:
    """The batch cast to ``target``: columns matched by name, in target order, all rows kept.

    A null stays null. If any non-null value does not fit its target type the call
    raises :class:`SchemaMismatchError` naming the columns and counts, before anything
    is returned; the check is one aggregate pass over the batch.
    """
    have = set(batch.columns)
    missing = [f.name for f in target.fields if f.name not in have]
    if missing:
        raise SchemaMismatchError(f"batch lacks columns {missing}")
    cast = {f.name: F.col(f.name).try_cast(f.dataType) for f in target.fields}
    checks = [F.count_if(F.col(n).isNotNull() & c.isNull()).alias(n) for n, c in cast.items()]
    bad = {k: v for k, v in batch.agg(*checks).first().asDict().items() if v}
    if bad:
        raise SchemaMismatchError(f"values that do not fit the target type, per column: {bad}")
    return batch.select(*[c.alias(n) for n, c in cast.items()])
