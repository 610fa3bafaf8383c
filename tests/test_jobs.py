"""Laws of the order jobs: one-pass backfill, set-based replay and resumed backfill all
equal running the daily jobs day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from layercake.plans import replay, silver
from layercake.plans.warehouse import Warehouse
from layercake.sources.tables import table_scan
from tests.rows import START, orders_frame

END = START + dt.timedelta(days=8)
CMP = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "source_file", "extracted_at",
       "purchase_date"]


def _silver(spark, wh):
    return sorted((tuple(r[c] for c in CMP) for r in table_scan(spark, wh.silver_orders).collect()), key=repr)


def test_backfill_and_replay_equal_the_daily_loop(spark, tmp_path):
    orders = orders_frame(spark)
    daily, one_pass, replayed = (Warehouse(str(tmp_path / n)) for n in ("daily", "backfill", "replay"))
    loop = replay.replay_days_one_by_one(spark, orders, daily, START, END)
    silver.backfill_orders(spark, orders, one_pass, START, END)
    counts = replay.replay_days(spark, orders, replayed, START, END).collect()

    want = _silver(spark, daily)
    assert len(want) > 10
    assert _silver(spark, one_pass) == want
    assert _silver(spark, replayed) == want
    assert table_scan(spark, one_pass.bronze_orders).count() == table_scan(spark, daily.bronze_orders).count()

    by_day = {r["purchase_date"]: r for r in counts}
    size = 0
    for step in loop:
        got = by_day[step["purchase_date"]]
        assert (got["bronze_rows"], got["source_rows"], got["updated"], got["inserted"]) == \
            (step["bronze_rows"], step["source_rows"], step["updated"], step["inserted"])
        size += step["inserted"]
        assert got["silver_rows"] == size

    from layercake.plans import bronze, reports
    rewritten = {r["purchase_date"]: r["partitions_rewritten"]
                 for r in reports.daily_upsert_partitions_rewritten(bronze.land_orders(orders)).collect()}
    for step in loop:
        assert step["partitions"] == rewritten.get(step["purchase_date"], 0), step

    mid = START + dt.timedelta(days=3)
    as_of_set = replay.silver_as_of(spark, replayed, mid)
    as_of_loop = replay.silver_as_of(spark, daily, mid)
    key = lambda df: sorted((tuple(r[c] for c in CMP) for r in df.collect()), key=repr)
    assert key(as_of_set) == key(as_of_loop)


def test_resumed_backfill_equals_uninterrupted(spark, tmp_path):
    orders = orders_frame(spark, seed=5)
    clean, resumed = Warehouse(str(tmp_path / "clean")), Warehouse(str(tmp_path / "resumed"))
    silver.resumable_backfill(spark, orders, clean, START, END, chunk_days=2)

    class Stop(Exception):
        pass

    def stop(first, last):
        if first <= START + dt.timedelta(days=4) <= last:
            raise Stop()

    try:
        silver.resumable_backfill(spark, orders, resumed, START, END, chunk_days=2, after_bronze=stop)
    except Stop:
        pass
    ran = silver.resumable_backfill(spark, orders, resumed, START, END, chunk_days=2)
    assert ran[0][0] == START + dt.timedelta(days=4)
    assert _silver(spark, resumed) == _silver(spark, clean)
    bronze_count = lambda wh: table_scan(spark, wh.bronze_orders).count()
    assert bronze_count(resumed) == bronze_count(clean)


def test_history_stays_complete_across_jobs(spark, tmp_path):
    from layercake.plans import bronze
    from layercake.streaming.orders import upsert_later_rows

    orders, wh = orders_frame(spark), Warehouse(str(tmp_path))
    day = lambda n: START + dt.timedelta(days=n)
    as_of = lambda d: sorted((tuple(r[c] for c in CMP) for r in replay.silver_as_of(spark, wh, d).collect()), key=repr)

    # The history begins with the third day's run, over a table that a backfill built.
    silver.backfill_orders(spark, orders, wh, day(0), day(1))
    bronze.ingest_orders_day(spark, orders, wh.bronze_orders, day(2))
    silver.upsert_orders_day(spark, wh, day(2), commit_history=True)
    assert as_of(day(2)) == _silver(spark, wh)

    # A corrected delivery of that day lacks some orders and changes the buyer of others.
    corrected = orders.where("order_id > 'o015'").withColumn("customer_id", F.lit("c99"))
    bronze.replace_orders_day(spark, corrected, wh.bronze_orders, day(2))
    silver.upsert_orders_day(spark, wh, day(2), commit_history=True)
    third = as_of(day(2))
    assert third == _silver(spark, wh) and "c99" in {r[1] for r in third}

    # Later jobs go on with the history unasked.
    silver.backfill_orders(spark, orders, wh, day(3), day(4))
    assert as_of(day(4)) == _silver(spark, wh)
    upsert_later_rows(orders, wh)
    assert as_of(END) == _silver(spark, wh)
