"""Incremental refresh, change log, erasure and failing writes. Rows not from the test tables are made up here."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from layercake.operators.merge import changed_rows, delete_rows
from layercake.plans import bronze, erasure, intake, replay, runs, silver
from layercake.plans.warehouse import Warehouse
from layercake.sources.landing import Landing
from layercake.sources.tables import Table, overwrite_table, table_scan
from tests.conftest import data_dir
from tests.rows import START, orders_frame

END = START + dt.timedelta(days=8)


class FewDays(Landing):
    """The test tables with the orders of few purchase days, so that few date folders are written."""

    def read(self, name):
        rows = super().read(name)
        return rows.where("order_purchase_timestamp rlike '^ *201[78]-0?11?-[012][05]'") if name == "landing_orders" else rows


def bag(df):
    return Counter(tuple(r) for r in df.select(*[c for c in df.columns if c != "_ingested_at"]).collect())


def day(n):
    return START + dt.timedelta(days=n)


def test_days_may_be_backfilled_in_any_order(spark, folder):
    orders, mixed, ordered = orders_frame(spark, n_orders=80), Warehouse(folder + "/a"), Warehouse(folder + "/b")
    silver.backfill_orders(spark, orders, mixed, day(4), END, commit_history=True)
    silver.backfill_orders(spark, orders, mixed, START, day(3))
    silver.backfill_orders(spark, orders, ordered, START, END)
    assert bag(table_scan(spark, mixed.silver_orders)) == bag(table_scan(spark, ordered.silver_orders))
    assert bag(replay.silver_as_of(spark, mixed, END)) == bag(table_scan(spark, ordered.silver_orders))


def tables_of(spark, wh):
    return [bag(table_scan(spark, t)) for t in (wh.bronze_orders, wh.bronze_items, wh.silver_orders, wh.silver_items, wh.fact_sales)]


def test_increments_equal_a_full_build(spark, folder, monkeypatch):
    land, wh = FewDays(spark, data_dir("odd")), Warehouse(folder)
    seen = Counter()
    for upto in (dt.datetime(2017, 11, 12), dt.datetime(2018, 1, 11)):
        intake.take_in(spark, land.orders, land.items, wh, upto)
        seen = bag(table_scan(spark, wh.fact_sales))

    # The last run stops before the fact is written, after bronze and silver were; then it is repeated.
    with monkeypatch.context() as broken:
        broken.setattr(intake, "sales_lines", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            intake.take_in(spark, land.orders, land.items, wh)
    changes = intake.take_in(spark, land.orders, land.items, wh)

    star = runs.star_of(land)
    want = [star.landed.where("purchase_date is not null"), bronze.stamp_ingestion(land.items), star.orders, star.items, star.fact]
    assert tables_of(spark, wh) == list(map(bag, want))
    old = {row[:2] for row in seen}
    assert bag(changes) == Counter((*row, "updated" if row[:2] in old else "inserted") for row in bag(star.fact) - seen)
    assert {r.change for r in changes.collect()} == {"inserted", "updated"}
    assert intake.take_in(spark, land.orders, land.items, wh).collect() == []


def test_changed_rows_compute_their_source_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def seen(k):
        computed.add(1)
        return k

    source = spark.range(20).select(F.udf(seen, "long")("id").alias("k"), F.lit(1).alias("v"))
    changed = changed_rows(spark.createDataFrame([(k, k % 2) for k in range(10)], "k long, v int"), source, ["k"])
    assert {r["k"]: r["change"] for r in changed.collect()} == {k: "updated" if k < 10 else "inserted" for k in range(20) if k > 9 or k % 2 == 0}
    assert computed.value == 20


def test_changed_rows_compare_nulls_and_dates(spark):
    old = spark.createDataFrame([(1, None, 5), (2, "x", 5), (3, "x", 5), (4, "x", 5)], "k long, v string, d int")
    new = spark.createDataFrame([(1, None, 5), (2, None, 5), (3, "y", 4), (4, "x", 6), (5, None, 1)], "k long, v string, d int")
    got = {r.k: r.change for r in changed_rows(old, new, ["k"], newest="d").collect()}
    assert got == {2: "updated", 4: "updated", 5: "inserted"}


def test_deleting_all_rows_leaves_an_empty_table(spark, folder):
    rows = spark.createDataFrame([(1, "a"), (1, "b")], "k long, v string")
    for part in (None, "k"):
        table = Table(f"{folder}/{part}", rows.schema, (), part)
        overwrite_table(rows, table)
        assert delete_rows(spark, table, {"v": rows.select("v")}) == (2, 0)
        assert table_scan(spark, table).collect() == []


def test_one_failing_table_leaves_the_others_renewed(spark, folder):
    land, wh = Landing(spark, data_dir("sf0.001")), Warehouse(folder)
    extracts = {n: land.read(silver.FULL_LOADS[n][0]) for n in silver.FULL_LOADS}
    silver.refresh_full_loads(spark, {n: df.where("extracted_at < '2018-06-01'") for n, df in extracts.items()}, wh)
    before = bag(table_scan(spark, wh.silver_customers))
    last = extracts["customers"].agg(F.max("customer_id")).first()[0]
    report = silver.refresh_each_full_load(spark, extracts, wh, {"customers": F.col("customer_id") != last})
    assert {r.table_name: (r.renewed, r.error is None) for r in report.collect()} == {"customers": (False, False), "products": (True, True), "items": (True, True)}
    assert bag(table_scan(spark, wh.silver_customers)) == before
    assert all(r.renewed for r in silver.refresh_each_full_load(spark, extracts, wh).collect())
    star = runs.star(spark, data_dir("sf0.001"))
    assert bag(table_scan(spark, wh.silver_customers)) == bag(star.customers)
    assert bag(table_scan(spark, wh.silver_items)) == bag(star.items)


def test_a_partitioned_table_keeps_its_rows_until_the_new_ones_are_complete(spark, folder):
    rows = spark.createDataFrame([(i % 5, str(i)) for i in range(50)], "d int, v string")
    table = Table(folder + "/t", rows.schema, (), "d")
    overwrite_table(rows, table)
    new = rows.where("d > 1").withColumn("v", F.upper(F.concat("v", F.lit("x")))).repartition(4)
    with pytest.raises(PySparkException):
        overwrite_table(silver.checked(new, F.col("v") != "49X", "v"), table)
    assert bag(table_scan(spark, table)) == bag(rows)
    overwrite_table(new, table)
    assert bag(table_scan(spark, table)) == bag(new)


def test_repeats_in_other_deliveries(spark):
    from layercake.plans.reports import duplicate_rows_by_file

    rows = [("a", "o1", None, 1), ("a", "o1", None, 1), ("a", "o1", None, 2), ("b", "o1", None, 9), ("b", "o2", "x", 9)]
    got = duplicate_rows_by_file(spark.createDataFrame(rows, "source_file string, order_id string, status string, extracted_at int"))
    assert {tuple(r) for r in got.collect()} == {("a", 3, 1, 2), ("b", 2, 0, 1)}
