"""Streaming jobs over the landing order-line files.

* :func:`start_daily_revenue` sums line revenue per purchase day. Lines take the purchase
  time of their order (a stream-static join with silver orders); a day is closed and
  emitted once the watermark passes its end plus the lateness bound, and lines arriving
  after that are dropped.
* :func:`start_line_dedup` drops re-delivered copies of a line that arrive within the
  lateness bound of the first copy; state older than the bound is discarded, so state
  size follows the arrival rate, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layercake.functions.money import cents
from layercake.functions.timestamps import instant_of, parse_purchase_time, wall_clock_of
from layercake.session import materialize
from layercake.sources import landing
from layercake.streaming.common import file_stream, trigger_of

#: The columns that identify one delivered order line (its content, not its file).
LINE_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
                "freight_value")


def start_daily_revenue(spark: SparkSession, folder: str, orders: DataFrame, out: str, checkpoint: str,
                        lateness: str = "2 days", fmt: str = "parquet", max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Closed daily revenue of the line stream, by the purchase day of each line's order.

    ``orders`` is a static table with ``order_id`` and ``order_purchase_timestamp`` (silver
    orders), read once when the stream starts; lines of unknown orders are left out, as
    in the sales fact.
    """
    lines = file_stream(spark, folder, landing.ORDER_ITEMS, fmt, max_files_per_trigger)
    # The static side is joined on every micro-batch: materialize it once, so a trigger
    # scans (order id, purchase time) instead of re-deriving silver orders.
    bought = materialize(orders.select(
        "order_id", instant_of(parse_purchase_time("order_purchase_timestamp")).alias("event_time")))
    timed = lines.join(bought, "order_id", "inner").where(F.col("event_time").isNotNull())
    daily = (timed.withWatermark("event_time", lateness)
             .groupBy(F.window("event_time", "1 day"))
             .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(cents("price")).alias("_rev")))
    result = daily.select(F.to_date(wall_clock_of(F.col("window.start"))).alias("purchase_date"),
                          "n_lines", F.col("_rev").cast("double").alias("revenue"))
    return trigger_of(result.writeStream.outputMode("append").format("parquet")
                      .option("path", out).option("checkpointLocation", checkpoint), trigger).start()


def start_line_dedup(spark: SparkSession, folder: str, out: str, checkpoint: str, lateness: str = "3 days",
                     fmt: str = "parquet", max_files_per_trigger: int | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Line rows without re-delivered copies that land within ``lateness`` of the first."""
    lines = file_stream(spark, folder, landing.ORDER_ITEMS, fmt, max_files_per_trigger)
    kept = (lines.withColumn("_event", instant_of("extracted_at"))
            .withWatermark("_event", lateness)
            .dropDuplicatesWithinWatermark(list(LINE_COLUMNS))
            .drop("_event"))
    return trigger_of(kept.writeStream.outputMode("append").format("parquet")
                      .option("path", out).option("checkpointLocation", checkpoint), trigger).start()
