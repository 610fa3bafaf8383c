"""Shared pieces of the streaming jobs: file sources, triggers and running to completion.

Every job reads landing files as they arrive in a folder (oldest first), keeps its
progress in a checkpoint folder, and writes through an exactly-once sink: the Parquet
file sink (which commits through its own log), or ``foreachBatch`` with an idempotent
write. Restarting a job on the same checkpoint resumes where it stopped; a micro-batch
that was cut short is replayed and written exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from layercake.sources.csv import READ_OPTIONS


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing files of ``folder`` as a stream, oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return reader.options(**READ_OPTIONS).csv(folder)
    return reader.format(fmt).load(folder)


def trigger_of(writer, trigger: dict | None):
    """Apply a trigger; the default processes what is available now, then stops."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to stop; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
