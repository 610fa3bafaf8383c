"""Session helpers: the shared working folder and run folders for job output."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

#: Settings the jobs are designed for. They are suggestions for the application that owns
#: the session; the library itself never changes a running session's configuration.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Remove checkpoint files of materialized intermediates once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """Return the folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage; the function refuses to invent
    one there. In local mode (tests, notebooks) an unset folder is replaced by a fresh
    temporary one, which is then registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="layercake-")
    log.warning("spark.checkpoint.dir unset in local mode; using %s", folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    For intermediates that several later steps read: they are computed once, and the
    lineage behind them is cut, so a lost executor recomputes nothing upstream.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
