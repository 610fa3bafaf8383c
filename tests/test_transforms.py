"""Named row and column transforms, and the readiness gate of the gold refresh."""

from __future__ import annotations

import datetime as dt

import pytest

from layercake.operators.transforms import dedup_by_key, derive_date, filter_day, sorted_preview
from layercake.plans import bronze, gold, silver
from layercake.plans.warehouse import Warehouse
from layercake.sources.tables import exists
from tests.rows import START, orders_frame


def test_derive_date_strict_and_lenient(spark):
    df = spark.createDataFrame([("2017-05-01 10:00:00",), ("2017-05-01",), ("n/a",)], "s string")
    strict = [r["d"] for r in derive_date(df, "s", "d").collect()]
    lenient = [r["d"] for r in derive_date(df, "s", "d", strict=False).collect()]
    assert strict == [dt.date(2017, 5, 1), None, None]
    assert lenient[1] == dt.date(2017, 5, 1) and lenient[2] is None


def test_filter_day_and_preview(spark):
    df = spark.createDataFrame([("b", dt.date(2017, 5, 1)), ("a", None), ("c", dt.date(2017, 5, 2))], "k string, d date")
    assert [r["k"] for r in filter_day(df, "d", dt.date(2017, 5, 1)).collect()] == ["b"]
    assert [r["k"] for r in sorted_preview(df, ["k"], 2).collect()] == ["a", "b"]


def test_dedup_by_key_with_order_keeps_the_greatest(spark):
    df = spark.createDataFrame([("k", 1, "x"), ("k", 2, None), ("k", 2, "a")], "k string, v int, w string")
    assert [tuple(r) for r in dedup_by_key(df, ["k"], ["v"]).collect()] == [("k", 2, "a")]
    assert dedup_by_key(df, ["k"]).count() == 1


def test_gold_refresh_refuses_when_silver_lags(spark, tmp_path):
    wh = Warehouse(str(tmp_path))
    orders = orders_frame(spark)
    end = START + dt.timedelta(days=8)
    bronze.ingest_orders_range(spark, orders, wh.bronze_orders, START, end)
    silver.backfill_orders(spark, orders, Warehouse(str(tmp_path / "other")), START, end)
    silver.upsert_orders_day(spark, wh, START)  # silver holds only the first day
    with pytest.raises(gold.NotReadyError):
        gold.refresh_star(spark, wh)
    assert not exists(spark, wh.fact_sales) and not exists(spark, wh.dim_customers)
