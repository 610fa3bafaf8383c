"""Streaming jobs over the landing order files.

* :func:`start_bronze_ingest` lands every row under its purchase date, with the load time
  of its micro-batch; rows without a readable purchase time go to a quarantine table.
* :func:`start_silver_upsert` applies each micro-batch to silver orders; a row replaces
  the stored row of its order only if it is later by the silver rule, so any split into
  micro-batches (and any replay of one) ends in the same table as the batch jobs.
* :func:`start_hourly_counts` keeps running counts of rows and distinct orders per
  purchase hour in the streaming state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layercake.functions.timestamps import parse_purchase_time
from layercake.plans.bronze import land_orders
from layercake.plans.silver import apply_orders, commit_orders, keeps_history, latest_orders
from layercake.plans.warehouse import PURCHASE_DATE, Warehouse
from layercake.sources import landing
from layercake.sources.tables import conform, table_scan
from layercake.streaming.common import file_stream, trigger_of


def start_bronze_ingest(spark: SparkSession, folder: str, wh: Warehouse, checkpoint: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Land order files from ``folder`` into bronze orders and the quarantine.

    Two queries share the source, each with its own checkpoint and a Parquet file sink,
    so every row lands exactly once in one of the two tables even across restarts. The rows of
    a micro-batch are brought together by purchase date, so each date gets one file from it and
    dates are written in parallel, however few files the batch was read from.
    """
    rows = land_orders(file_stream(spark, folder, landing.ORDERS, fmt, max_files_per_trigger))
    good = conform(rows.where(F.col(PURCHASE_DATE).isNotNull()), wh.bronze_orders)
    bad = rows.where(F.col(PURCHASE_DATE).isNull()).select(
        *landing.ORDERS.fieldNames(), F.lit("bad_purchase_time").alias("reject_reason"))
    q1 = trigger_of(good.repartition(PURCHASE_DATE).writeStream.format("parquet").partitionBy(PURCHASE_DATE)
                    .option("path", wh.bronze_orders.path)
                    .option("checkpointLocation", f"{checkpoint}/bronze"), trigger).start()
    q2 = trigger_of(bad.writeStream.format("parquet")
                    .option("path", wh.quarantine_orders.path)
                    .option("checkpointLocation", f"{checkpoint}/quarantine"), trigger).start()
    return [q1, q2]


_HEAD = (PURCHASE_DATE, "extracted_at")


def _order_rank(df: DataFrame) -> F.Column:
    """Silver order of two rows of one order: purchase date, extraction time, then the rest."""
    rest = [c for c in landing.ORDERS.fieldNames() if c not in ("order_id", "extracted_at")]
    return F.struct(*_HEAD, *rest)


def upsert_later_rows(batch: DataFrame, wh: Warehouse) -> dict:
    """Upsert a batch of landing order rows into silver, keeping the later row of each order.

    Rows are compared on (purchase date, extraction time) first, which needs only those
    columns of the stored table; whole stored rows are read only for orders where both
    are equal (exact re-deliveries and corrected snapshots landing together).
    """
    spark = batch.sparkSession
    current = table_scan(spark, wh.silver_orders)
    stored = current.select("order_id", F.struct(*_HEAD).alias("_stored"))
    j = latest_orders(land_orders(batch)).withColumn("_new", F.struct(*_HEAD)).join(stored, "order_id", "left").persist()
    try:
        later = j.where(F.col("_stored").isNull() | (F.col("_new") > F.col("_stored"))).drop("_new", "_stored")
        tied = j.where(F.col("_new") == F.col("_stored")).drop("_new", "_stored")
        if not tied.isEmpty():
            full = current.join(tied.select("order_id"), "order_id", "left_semi")
            full = full.select("order_id", _order_rank(full).alias("_stored"))
            later = later.unionByName(
                tied.withColumn("_new", _order_rank(tied)).join(full, "order_id")
                .where(F.col("_new") > F.col("_stored")).drop("_new", "_stored"))
        if keeps_history(spark, wh):  # first, since the upsert changes what counts as later
            commit_orders(spark, wh, later)
        return apply_orders(spark, wh, later)
    finally:
        j.unpersist()


def start_silver_upsert(spark: SparkSession, folder: str, wh: Warehouse, checkpoint: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Apply landing order files to silver orders micro-batch by micro-batch.

    The per-batch upsert keeps the greater row per order, so replaying a batch after a
    restart changes nothing.
    """
    rows = file_stream(spark, folder, landing.ORDERS, fmt, max_files_per_trigger)
    return trigger_of(rows.writeStream.foreachBatch(lambda b, _id: upsert_later_rows(b, wh))
                      .option("checkpointLocation", checkpoint), trigger).start()


def start_hourly_counts(spark: SparkSession, folder: str, out: str, checkpoint: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Running rows and distinct orders per purchase hour; read them with :func:`hourly_counts`.

    No row is dropped for lateness, so the state holds every hour seen (rows) and every
    (hour, order) pair seen (distinct orders). Each query writes its complete result on
    every micro-batch, replacing the previous one, which makes a replayed batch harmless.
    """
    rows = file_stream(spark, folder, landing.ORDERS, fmt, max_files_per_trigger)
    timed = rows.withColumn("hour_start", F.date_trunc("hour", parse_purchase_time("order_purchase_timestamp"))) \
        .where(F.col("hour_start").isNotNull())
    n_rows = timed.groupBy("hour_start").agg(F.count(F.lit(1)).alias("n_rows"))
    n_orders = (timed.where(F.col("order_id").isNotNull()).dropDuplicates(["hour_start", "order_id"])
                .groupBy("hour_start").agg(F.count(F.lit(1)).alias("n_orders")))

    def sink(path):
        return lambda b, _id: b.write.mode("overwrite").parquet(path)

    q1 = trigger_of(n_rows.writeStream.outputMode("complete").foreachBatch(sink(f"{out}/rows"))
                    .option("checkpointLocation", f"{checkpoint}/rows"), trigger).start()
    q2 = trigger_of(n_orders.writeStream.outputMode("complete").foreachBatch(sink(f"{out}/orders"))
                    .option("checkpointLocation", f"{checkpoint}/orders"), trigger).start()
    return [q1, q2]


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest result of :func:`start_hourly_counts`."""
    rows = spark.read.parquet(f"{out}/rows")
    orders = spark.read.parquet(f"{out}/orders")
    return (rows.join(orders, "hour_start", "left")
            .select(F.col("hour_start").cast("timestamp_ntz").alias("hour_start"), "n_rows",
                    F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders")))

