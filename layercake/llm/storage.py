"""Intermediate tables and binary files in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from layercake.session import run_dir


def stored(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Cuts the lineage as a checkpoint does. Unlike one it also tells the planner the true size,
    which a loop of joins needs: estimates multiply from turn to turn otherwise.

    Then the driver collects its garbage. Executors keep the shuffle files of finished steps, and the
    driver their plans and compiled code, until it does, which can take half an hour by itself.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1) if "://" in path or path.startswith("file:") else f"file://{path}")


def new_file(folder: str, ending: str) -> str:
    """A name that no other task attempt uses, so a repeated task never meets a half-written file."""
    return f"{folder}/{uuid.uuid4().hex}{ending}"
