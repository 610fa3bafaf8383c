"""Text expressions used by cleaning and quality checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from layercake.functions.timestamps import strip_outer_space


def fold(c: Column | str) -> Column:
    """Outer white space removed and lower-cased; accents are kept."""
    return F.lower(strip_outer_space(c))


def fold_spaces(c: Column | str) -> Column:
    """Outer spaces (only the space character) removed and lower-cased."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def is_blank(c: Column | str) -> Column:
    """True for non-null text that is empty once spaces are trimmed."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & (F.trim(col) == F.lit(""))
