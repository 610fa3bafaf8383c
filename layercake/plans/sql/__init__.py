"""SQL restatements of the reports, for checking the Spark jobs against another engine.

The statements live in :mod:`layercake.plans.sql.reports_sql`, written for DuckDB over
the landing extracts registered as views under their table names.
"""

from __future__ import annotations

from layercake.plans.sql.reports_sql import RESTATEMENTS


def sql_restatements() -> dict[str, str]:
    """Map query name -> SQL text for every query whose whole output SQL can state."""
    return dict(RESTATEMENTS)
