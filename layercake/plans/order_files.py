"""Raw order files, line by line: sound records go to a typed bronze table, broken lines to a quarantine.

Records of these files never span lines, so each line is judged on its own. The quarantine keeps the
raw text and the reason, from which a line can be mended and taken in again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.timestamps import parse_time, strip_outer_space
from layercake.plans.bronze import stamp_ingestion
from layercake.plans.warehouse import PURCHASE_DATE, Warehouse
from layercake.sources.csv import bad_quoting, split_line
from layercake.sources.landing import ORDERS
from layercake.sources.tables import append_partitioned, guarded_write

FIELDS = ORDERS.fieldNames()[:8]
TIMES = FIELDS[3:]


def read_order_lines(lines: DataFrame) -> DataFrame:
    """Lines (``source_file``, ``line_no``, ``line``) with the eight order fields and ``reject_reason``.

    Null, empty and blank lines are left out; a carriage return at the end is ignored. Reasons, the
    first that holds: ``bad_quotes``, ``field_count`` and ``bad_time`` (a time of another layout or
    that doesn't exist, or no purchase time). Rejected lines have nulls in all fields. Texts stay as
    they are, and a blank time is null.
    """
    record = F.regexp_replace("line", "\\r\\z", "")
    rows = lines.select("source_file", "line_no", "line", record.alias("record")).where(strip_outer_space("record") != "")
    rows = rows.withColumn("fields", F.when(~bad_quoting(F.col("record")), split_line(F.col("record"))))
    texts = {name: F.get("fields", F.lit(i)) for i, name in enumerate(FIELDS)}
    rows = rows.select("source_file", "line_no", "line", F.when(F.col("fields").isNotNull(), F.size("fields")).alias("n"), *[
        (F.struct(parse_time(text).alias("time"), (strip_outer_space(text) != "").alias("given")) if name in TIMES else text).alias(name)
        for name, text in texts.items()])
    unread = F.col(f"{TIMES[0]}.time").isNull()
    for name in TIMES[1:]:
        unread |= F.col(f"{name}.time").isNull() & F.coalesce(F.col(f"{name}.given"), F.lit(False))
    reason = F.when(F.col("n").isNull(), "bad_quotes").when(F.col("n") != len(FIELDS), "field_count").when(unread, "bad_time")
    rows = rows.withColumn("reject_reason", reason)
    sound = F.col("reject_reason").isNull()
    return rows.select("source_file", "line_no", "line", *[
        F.when(sound, F.col(f"{name}.time" if name in TIMES else name)).alias(name) for name in FIELDS], "reject_reason")


def ingest_order_lines(spark: SparkSession, lines: DataFrame, wh: Warehouse) -> dict[str, int]:
    """Append sound lines to bronze under their purchase date and the others to the quarantine; rows of each."""
    sound = F.col("reject_reason").isNull()
    # Kept while both tables are written, since reading a line costs far more than writing it.
    rows = read_order_lines(lines).withColumn("line", F.when(~sound, F.col("line"))).persist()
    try:
        accepted = stamp_ingestion(rows.where(sound).withColumn(PURCHASE_DATE, F.to_date(TIMES[0])))
        return {"accepted": guarded_write(accepted, lambda df: append_partitioned(df, wh.order_lines)),
                "rejected": guarded_write(rows.where(~sound), lambda df: append_partitioned(df, wh.rejected_lines))}
    finally:
        rows.unpersist()
