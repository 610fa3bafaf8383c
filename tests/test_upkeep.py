"""Key-hash parts, the record of loaded days and trimmed histories. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from layercake.operators import history
from layercake.operators.merge import delete_rows, upsert_table
from layercake.plans import accounts, bronze, gold, loaded_days, silver
from layercake.plans.warehouse import DIM_PRODUCTS, Warehouse
from layercake.sources import landing
from layercake.sources.tables import Table, overwrite_table, table_scan
from tests.rows import START, orders_frame


def day(n):
    return START + dt.timedelta(days=n)


def bag(df):
    return Counter(tuple(r) for r in df.select(*[c for c in df.columns if c != "_ingested_at"]).collect())


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def parts(changed):
    return {f.rsplit("/", 2)[-2] for f in changed}


def members(spark, n, category="toys"):
    return spark.range(n).select(F.concat(F.lit("p"), "id").alias("product_id"), F.lit(category).alias("category"))


def test_a_merge_rewrites_only_the_parts_that_change(spark, folder):
    dim = Table(f"{folder}/dim", DIM_PRODUCTS, ("product_id",), parts=8)
    upsert_table(spark, members(spark, 200), dim)
    first = files(dim.path)
    assert len(parts(first)) == 8
    assert upsert_table(spark, members(spark, 200), dim)["partitions"] == []
    assert files(dim.path) == first
    one = spark.createDataFrame([("p7", None)], DIM_PRODUCTS)
    result = upsert_table(spark, one, dim)
    assert (result["updated"], result["inserted"], len(result["partitions"])) == (1, 0, 1)
    assert len(parts(first - files(dim.path))) == 1
    assert bag(table_scan(spark, dim)) == bag(members(spark, 200).where("product_id <> 'p7'").union(one))
    before = files(dim.path)
    assert delete_rows(spark, dim, {"product_id": one.select("product_id")}) == (1, 199)
    assert len(parts(before - files(dim.path))) == 1


def test_the_number_of_parts_may_change(spark, folder):
    few, many = (Table(f"{folder}/dim", DIM_PRODUCTS, ("product_id",), parts=n) for n in (1, 8))
    upsert_table(spark, members(spark, 50), few)
    upsert_table(spark, members(spark, 60, "books").where("product_id > 'p3'"), many)
    want = members(spark, 50).where("product_id <= 'p3'").union(members(spark, 60, "books").where("product_id > 'p3'"))
    assert bag(table_scan(spark, many)) == bag(want)
    overwrite_table(members(spark, 3), many)  # a full load also empties the parts it has no rows for
    assert bag(table_scan(spark, many)) == bag(members(spark, 3))


def test_days_that_were_never_run_are_caught_up(spark, folder):
    orders, wh, whole = orders_frame(spark, n_orders=80), Warehouse(folder + "/a"), Warehouse(folder + "/b")
    start, end, empty = day(-2), day(9), day(-1)
    silver.load_orders_days(spark, orders, wh, [start, empty, day(1), day(2), day(4)])
    bronze.ingest_orders_day(spark, orders, wh.bronze_orders, day(5))
    silver.upsert_orders_day(spark, wh, day(5))
    assert silver.catch_up_orders(spark, orders, wh, start, end) == [day(0), day(3), *map(day, range(6, 10))]
    assert silver.catch_up_orders(spark, orders, wh, start, end) == []
    runs = {r.purchase_date: r.run for r in loaded_days.calendar(spark, wh.bronze_orders, start, day(10)).collect()}
    assert (runs[empty], runs[day(5)], runs[day(0)], runs[day(10)]) == (1, 2, 3, None)
    silver.backfill_orders(spark, orders, whole, start, end)
    assert loaded_days.missed(spark, whole.bronze_orders, start, end) == []
    for table in ("bronze_orders", "silver_orders"):
        assert bag(table_scan(spark, getattr(wh, table))) == bag(table_scan(spark, getattr(whole, table)))


def test_a_refresh_may_check_only_newly_loaded_days(spark, folder):
    wh, orders = Warehouse(folder), orders_frame(spark)
    seen = dt.datetime(2017, 6, 1)
    loads = {"customers": (landing.CUSTOMERS, "customer_id"), "products": (landing.PRODUCTS, "product_id"), "items": (landing.ORDER_ITEMS, "order_id")}
    for which, (schema, key) in loads.items():
        given = {key: "o001", "extracted_at": seen, "order_item_id": 1, "customer_unique_id": "u"}
        silver.refresh_full_load(spark, spark.createDataFrame([tuple(given.get(c) for c in schema.fieldNames())], schema), wh, which)
    silver.backfill_orders(spark, orders, wh, START, day(2))
    gold.refresh_star(spark, wh, since_last=True)
    overwrite_table(table_scan(spark, wh.silver_orders).where("order_id = 'o001'"), wh.silver_orders)
    with pytest.raises(gold.NotReadyError):
        gold.refresh_star(spark, wh)
    gold.refresh_star(spark, wh, since_last=True)  # days checked before aren't checked again
    bronze.ingest_orders_day(spark, orders, wh.bronze_orders, day(3))
    for _ in range(2):  # a failed check is repeated
        with pytest.raises(gold.NotReadyError):
            gold.refresh_star(spark, wh, since_last=True)


def test_kept_versions_read_as_before_a_trim(spark, folder):
    rows = [(1, "a", "New", 0), (2, "b", None, 0), (1, "a", "open", 1), (3, "c", "New", 2), (1, "a", "New", 4), (3, "c", None, 5)]
    feed = spark.createDataFrame([(*r, dt.datetime(2020, 1, 1)) for r in rows], "account_id int, name string, status string, batch_no int, changed_at timestamp")
    path = f"{folder}/history"
    accounts.commit_batches(feed.where("batch_no < 5"), path)
    before = [bag(accounts.as_of(accounts.read_history(spark, path), v)) for v in (3, 4)]
    assert accounts.trim_history(spark, path, keep=2) == 3
    stored = files(path)
    assert accounts.trim_history(spark, path, keep=2) == 0 and files(path) == stored
    hist = accounts.read_history(spark, path)
    assert [bag(accounts.as_of(hist, v)) for v in (3, 4)] == before
    with pytest.raises(history.UnknownVersionError):
        accounts.as_of(hist, 2)
    assert bag(hist.select("account_id", "status")) == Counter([(1, "open"), (2, None), (3, "New"), (1, "New")])
    assert bag(accounts.status_counts(hist).select("version", "status", "n_accounts")) == Counter(
        [(3, "open", 1), (3, None, 1), (3, "New", 1), (4, "New", 2), (4, None, 1)])
    accounts.commit_batches(feed.where("batch_no = 5"), path)
    assert bag(accounts.current(accounts.read_history(spark, path))) == Counter([(1, "a", "New"), (2, "b", None), (3, "c", None)])
