"""Physical plans: pruning, partial aggregation and no Python in the hot path."""

from __future__ import annotations

import datetime as dt

from layercake.operators.dedup import latest_per_key
from layercake.plans import runs
from layercake.plans.warehouse import Warehouse
from layercake.sources.tables import append_partitioned, partition_scan, table_scan
from tests.conftest import data_dir
from tests.rows import orders_frame
from layercake.plans import bronze


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_read_touches_one_partition(spark, folder):
    wh = Warehouse(folder)
    append_partitioned(bronze.land_orders(orders_frame(spark)).where("purchase_date IS NOT NULL"), wh.bronze_orders)
    day = dt.date(2017, 5, 2)
    df = partition_scan(spark, wh.bronze_orders, day)
    plan = _plan(df)
    assert "purchase_date=2017-05-02" in plan or "PartitionFilters: [isnotnull(purchase_date" in plan
    assert df.count() == table_scan(spark, wh.bronze_orders).where(f"purchase_date = DATE'{day}'").count()
    assert "PartitionFilters" in _plan(table_scan(spark, wh.bronze_orders).where(f"purchase_date = DATE'{day}'"))


def test_latest_row_is_pre_aggregated_before_the_shuffle(spark):
    df = latest_per_key(orders_frame(spark), ["order_id"])
    plan = _plan(df)
    assert "partial_max" in plan


def test_flagship_has_no_python_and_prunes_columns(spark):
    df = runs.sales_by_state_category(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<order_id:string,order_item_id:int,product_id:string" in plan


def test_status_periods_hold_every_version(spark):
    from layercake.plans import accounts
    from layercake.sources.landing import Landing
    from tests.conftest import data_dir

    feed = Landing(spark, data_dir("sf0.001")).account_feed
    periods = [tuple(r) for r in accounts.status_periods(feed).collect()]
    table = {}
    batches = sorted(map(tuple, accounts.batch_rows(feed).collect()), key=lambda r: r[:2])
    for version in sorted({b[0] for b in batches}):
        table |= {account: (name, status) for batch, account, name, status in batches if batch == version}
        now = [(a, (name, status)) for a, since, to, name, status in periods if since <= version and (to is None or to >= version)]
        assert len(now) == len(table) and dict(now) == table


def test_late_item_changes(spark):
    from datetime import date

    from layercake.plans import reports

    day = date(2018, 3, 1)
    fact = spark.createDataFrame([("o", 1, "p", day, 5.0, 1.0), ("o", 2, None, day, 5.0, 1.0), ("o", 3, "p", day, None, 1.0)],
                                 "order_id string, order_item_id int, product_id string, purchase_date date, item_value double, freight_value double")
    items = spark.createDataFrame([("o", 1, "p", 6.0, 1.0), ("o", 2, None, 5.0, 1.0), ("o", 3, "p", 2.0, 1.0), ("o", 4, "p", 1.0, 1.0)],
                                  "order_id string, order_item_id int, product_id string, price double, freight_value double")
    got = sorted(tuple(r) for r in reports.late_item_changes(fact, items).collect())
    assert got == [("o", 1, day, "p", "p", 5.0, 6.0, 1.0, 1.0), ("o", 3, day, "p", "p", None, 2.0, 1.0, 1.0)]
