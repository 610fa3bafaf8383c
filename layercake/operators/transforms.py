"""Small row and column transforms the layer jobs compose through ``DataFrame.transform``."""

from __future__ import annotations

from datetime import date
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.functions.timestamps import parse_purchase_time
from layercake.operators.dedup import latest_per_key


def filter_day(df: DataFrame, column: str, day: date) -> DataFrame:
    """Rows whose date column equals ``day``; null dates never match."""
    return df.where(F.col(column) == F.lit(day))


def filter_days(df: DataFrame, column: str, start: date | None, end: date | None) -> DataFrame:
    """Rows whose date column lies in ``start..end`` inclusive; null dates never match.

    A ``None`` bound leaves that side open.
    """
    cond = F.col(column).isNotNull()
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return df.where(cond)


def derive_date(df: DataFrame, source: str, name: str, strict: bool = True) -> DataFrame:
    """Add the calendar date of a timestamp column, or of raw time text.

    A timestamp column is truncated to its date. A text column is read as a purchase
    time: with ``strict`` only the two accepted layouts parse (anything else is null);
    otherwise Spark's lenient ``try_to_date`` is used.
    """
    col = F.col(source)
    if dict(df.dtypes)[source] != "string":
        return df.withColumn(name, F.to_date(col))
    parsed = F.to_date(parse_purchase_time(col)) if strict else F.try_to_date(col)
    return df.withColumn(name, parsed)


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Pick, order and rename columns (source name -> new name)."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key.

    With ``order_by`` the survivor is the row with the greatest values of those columns,
    then of the remaining columns in table order (fully determined); without it, the
    survivor is whichever row Spark keeps (``dropDuplicates``).
    """
    if order_by is None:
        return df.dropDuplicates(list(keys))
    return latest_per_key(df, keys, first=tuple(order_by))


def sorted_preview(df: DataFrame, by: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ascending order of ``by`` (a distributed top-n, no full sort)."""
    return df.orderBy(*by).limit(n)
