"""Streaming jobs end in the same state as the batch jobs, across stops and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from layercake.functions.timestamps import parse_purchase_time
from layercake.plans import bronze, silver
from layercake.plans.warehouse import Warehouse
from layercake.sources import landing
from layercake.sources.csv import write_csv
from layercake.sources.tables import table_scan
from layercake.streaming import items as item_streams
from layercake.streaming import orders as order_streams
from layercake.streaming.common import await_all
from tests.rows import orders_frame

CMP = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "source_file", "extracted_at",
       "purchase_date"]


def _arrive(df, folder, parts=3, fmt="parquet"):
    """Yield after each slice of extraction time lands in ``folder``."""
    cuts = sorted({r[0] for r in df.select("extracted_at").distinct().collect()})
    bounds = [cuts[len(cuts) * i // parts] for i in range(1, parts)] + [None]
    lo = None
    for hi in bounds:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("extracted_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("extracted_at") < F.lit(hi))
        part = df.where(cond)
        if fmt == "csv":
            write_csv(part, folder, mode="append")
        else:
            part.write.mode("append").parquet(folder)
        yield
        lo = hi


def _sorted(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_bronze_ingest_and_silver_upsert_streams(spark, tmp_path):
    orders = orders_frame(spark, seed=11)
    wh = Warehouse(str(tmp_path / "wh"))
    src_csv, src = str(tmp_path / "csv"), str(tmp_path / "pq")
    for _ in _arrive(orders, src_csv, fmt="csv"):
        await_all(order_streams.start_bronze_ingest(spark, src_csv, wh, str(tmp_path / "ck1"), "csv",
                                                    max_files_per_trigger=1))
    for _ in _arrive(orders, src):
        await_all([order_streams.start_silver_upsert(spark, src, wh, str(tmp_path / "ck2"), max_files_per_trigger=1)])

    landed = bronze.land_orders(orders)
    assert _sorted(table_scan(spark, wh.bronze_orders), CMP) == _sorted(landed.where("purchase_date IS NOT NULL"), CMP)
    assert table_scan(spark, wh.quarantine_orders).count() == landed.where("purchase_date IS NULL").count()
    assert _sorted(table_scan(spark, wh.silver_orders), CMP) == _sorted(silver.latest_orders(landed), CMP)


def test_bronze_stream_writes_one_file_per_date_of_a_batch(spark, tmp_path):
    orders = orders_frame(spark, seed=17)
    wh, src = Warehouse(str(tmp_path / "wh")), str(tmp_path / "csv")
    write_csv(orders.repartition(4), src)
    await_all(order_streams.start_bronze_ingest(spark, src, wh, str(tmp_path / "ck"), "csv", max_files_per_trigger=4))
    files = (table_scan(spark, wh.bronze_orders).select("purchase_date", F.input_file_name().alias("file"))
             .groupBy("purchase_date").agg(F.countDistinct("file").alias("n")))
    assert {r["n"] for r in files.collect()} == {1}


def test_hourly_counts_stream(spark, tmp_path):
    orders = orders_frame(spark, seed=13)
    src, out = str(tmp_path / "pq"), str(tmp_path / "out")
    for _ in _arrive(orders, src):
        await_all(order_streams.start_hourly_counts(spark, src, out, str(tmp_path / "ck"), max_files_per_trigger=1))
    got = {r["hour_start"]: (r["n_rows"], r["n_orders"]) for r in order_streams.hourly_counts(spark, out).collect()}
    want = {}
    for r in orders.select(F.date_trunc("hour", parse_purchase_time("order_purchase_timestamp")).alias("h"),
                           "order_id").collect():
        if r["h"] is None:
            continue
        n, ids = want.get(r["h"], (0, set()))
        want[r["h"]] = (n + 1, ids | ({r["order_id"]} if r["order_id"] is not None else set()))
    assert got == {h: (n, len(ids)) for h, (n, ids) in want.items()}


def _items(spark):
    # Lines made up for the test: two orders on two days, one line re-delivered twice.
    x = dt.datetime(2017, 5, 1, 12)
    rows = [("o1", 1, "p1", "s", None, 10.0, 1.0, "a.csv", x),
            ("o1", 1, "p1", "s", None, 10.0, 1.0, "b.csv", x + dt.timedelta(hours=5)),
            ("o2", 1, "p2", "s", None, 5.0, 1.0, "a.csv", x + dt.timedelta(days=1)),
            ("o1", 1, "p1", "s", None, 10.0, 1.0, "c.csv", x + dt.timedelta(days=9)),
            ("o3", 1, "p3", "s", None, 7.0, 1.0, "c.csv", x + dt.timedelta(days=9))]
    return spark.createDataFrame(rows, landing.ORDER_ITEMS)


def test_line_dedup_within_bound(spark, tmp_path):
    lines = _items(spark)
    src, out = str(tmp_path / "pq"), str(tmp_path / "out")
    x = dt.datetime(2017, 5, 1, 12)
    # Deliveries: the first copy and a copy 5 hours later; then a line 9 days on (moves the
    # watermark past the first copy's bound); then a third copy of the first line.
    slices = [F.col("extracted_at") <= F.lit(x + dt.timedelta(hours=5)),
              (F.col("extracted_at") > F.lit(x + dt.timedelta(hours=5))) & (F.col("order_id") != "o1"),
              (F.col("extracted_at") > F.lit(x + dt.timedelta(hours=5))) & (F.col("order_id") == "o1")]
    for cond in slices:
        lines.where(cond).write.mode("append").parquet(src)
        await_all([item_streams.start_line_dedup(spark, src, out, str(tmp_path / "ck"), lateness="3 days")])
    kept = sorted((r["order_id"], r["source_file"]) for r in spark.read.parquet(out).collect())
    # One of the two copies delivered together survives (which one is not fixed); the copy
    # arriving after the bound passed is kept.
    assert [k for k in kept if k[1] in ("a.csv", "b.csv") and k[0] == "o1"] in ([("o1", "a.csv")], [("o1", "b.csv")])
    assert [k for k in kept if k not in (("o1", "a.csv"), ("o1", "b.csv"))] == [("o1", "c.csv"), ("o2", "a.csv"),
                                                                                ("o3", "c.csv")]


def test_daily_revenue_closes_days_after_the_bound(spark, tmp_path):
    lines = _items(spark)
    orders = spark.createDataFrame(
        [("o1", "2017-05-01 10:00:00"), ("o2", "2017-05-02 10:00:00"), ("o3", "2017-05-10 10:00:00")],
        "order_id string, order_purchase_timestamp string")
    src, out = str(tmp_path / "pq"), str(tmp_path / "out")
    x = dt.datetime(2017, 5, 1, 12)
    # Deliveries: day 1's two lines; then day 2's line and day 10's (moving the watermark
    # past days 1 and 2); then a third line of day 1, now too late.
    slices = [F.col("extracted_at") <= F.lit(x + dt.timedelta(hours=5)),
              (F.col("extracted_at") > F.lit(x + dt.timedelta(hours=5))) & (F.col("order_id") != "o1"),
              (F.col("extracted_at") > F.lit(x + dt.timedelta(hours=5))) & (F.col("order_id") == "o1")]
    for cond in slices:
        lines.where(cond).write.mode("append").parquet(src)
        await_all([item_streams.start_daily_revenue(spark, src, orders, out, str(tmp_path / "ck"),
                                                    lateness="1 day")])
    got = sorted((r["purchase_date"], r["n_lines"], r["revenue"]) for r in spark.read.parquet(out).collect())
    # Days 1 and 2 are closed and emitted; day 1's line arriving after it closed is dropped;
    # day 10 is still open.
    assert got == [(dt.date(2017, 5, 1), 2, 20.0), (dt.date(2017, 5, 2), 1, 5.0)]


def test_tied_rows_are_resolved_on_whole_rows(spark, tmp_path):
    from layercake.streaming.orders import upsert_later_rows

    x = dt.datetime(2017, 5, 2, 3)
    row = lambda status, f: ("o1", "c1", status, "2017-05-01 10:00:00", None, None, None, None, f, x)
    wh = Warehouse(str(tmp_path / "wh"))
    upsert_later_rows(spark.createDataFrame([row("approved", "a.csv")], landing.ORDERS), wh)
    # Same purchase day and extraction time: the greater status wins, in either order.
    upsert_later_rows(spark.createDataFrame([row("shipped", "a.csv")], landing.ORDERS), wh)
    upsert_later_rows(spark.createDataFrame([row("created", "a.csv")], landing.ORDERS), wh)
    got = [(r["order_id"], r["order_status"]) for r in table_scan(spark, wh.silver_orders).collect()]
    assert got == [("o1", "shipped")]
    # An older extraction never replaces a newer one.
    older = ("o1", "c1", "zzz", "2017-05-01 10:00:00", None, None, None, None, "a.csv", x - dt.timedelta(hours=1))
    upsert_later_rows(spark.createDataFrame([older], landing.ORDERS), wh)
    assert [r["order_status"] for r in table_scan(spark, wh.silver_orders).collect()] == ["shipped"]


def test_deliveries_of_many_files_lose_no_lines(spark, tmp_path):
    # Distinct lines made up for the test, extracted over 16 days and dealt over the files out of order.
    x = dt.datetime(2017, 5, 1)
    rows = [(f"o{i}", 1, "p1", "s", None, 1.0, 1.0, "a.csv", x + dt.timedelta(hours=6 * i)) for i in range(64)]
    lines, half = spark.createDataFrame(rows, landing.ORDER_ITEMS), F.lit(x + dt.timedelta(days=8))
    for files in (1, 16):
        src, out, checkpoint = (str(tmp_path / f"{name}{files}") for name in ("pq", "out", "ck"))
        for part in (lines.where(F.col("extracted_at") < half), lines.where(F.col("extracted_at") >= half)):
            part.repartition(files).write.mode("append").parquet(src)
            await_all([item_streams.start_line_dedup(spark, src, out, checkpoint, lateness="1 day")])
        assert spark.read.parquet(out).count() == 64, files
