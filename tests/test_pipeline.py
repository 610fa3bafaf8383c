"""The daily pipeline end to end on a small hand-made set of orders, lines and registers.

The rows are made up for the test and cover null keys, a moved order, an unknown customer,
a null product, repeated lines and a day without orders.
"""

from __future__ import annotations

import datetime as dt

import pytest

from layercake.operators.merge import MergeCardinalityError, upsert_table
from layercake.plans import bronze, gold, reports, silver
from layercake.plans.warehouse import Warehouse
from layercake.sources import landing
from layercake.sources.tables import EmptyBatchError, Table, table_scan

X = dt.datetime(2017, 6, 1)  # one extraction time for every row


def _orders(spark):
    rows = [
        ("o1", "c1", "2017-05-01 00:00:00"), ("o1", "c1", "2017-05-01 08:00:00"),
        ("o2", "c2", "2017-05-01 23:59:59"), ("o3", None, "2017-05-01 12:00:00"),
        (None, "c1", "2017-05-01 13:00:00"), ("o4", "c1", "2017-05-01 14:00:00"),
        ("o4", "c2", "2017-05-02 00:00:00"), ("o5", "c9", "2017-05-02 09:00:00"),
        ("o6", "c1", "2017-04-30 10:00:00"), ("o7", "c1", None),
    ]
    full = [(o, c, None, t, None, None, None, None, "f.csv", X) for o, c, t in rows]
    return spark.createDataFrame(full, landing.ORDERS)


def _items(spark):
    rows = [("o1", 1, "p1", 10.0, 1.0), ("o1", 2, "p1", 10.0, 1.0), ("o1", 2, "p1", 10.0, 1.0),
            ("o4", 1, "p2", 25.5, 3.0), ("o5", 1, None, 7.0, 0.5), ("o5", None, "p2", 9.0, 1.0),
            ("o6", 1, "p1", 10.0, 1.0)]
    return spark.createDataFrame([(o, i, p, "s1", None, pr, fr, "i.csv", X) for o, i, p, pr, fr in rows],
                                 landing.ORDER_ITEMS)


def _customers(spark):
    rows = [("c1", "u1", "01310", "são paulo", "SP"), ("c2", "u2", "50010", "recife", "PE"),
            (None, "u0", "00000", "nowhere", "XX")]
    return spark.createDataFrame([r + (X,) for r in rows], landing.CUSTOMERS)


def _products(spark):
    rows = [("p1", "livros"), ("p2", None)]
    return spark.createDataFrame([(p, c, None, None, None, None, None, None, None, X) for p, c in rows],
                                 landing.PRODUCTS)


def _ids(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    wh = Warehouse(str(tmp_path_factory.mktemp("pipeline")))
    orders = _orders(spark)
    counts = [bronze.ingest_orders_day(spark, orders, wh.bronze_orders, dt.date(2017, 5, d)) for d in (1, 2, 3)]
    merges = []
    for d in (1, 2):
        merges.append(silver.upsert_orders_day(spark, wh, dt.date(2017, 5, d)))
        if d == 1:
            after_day1 = _ids(table_scan(spark, wh.silver_orders), "order_id", "order_purchase_timestamp")
    for extract, b, s in ((_items, wh.bronze_items, wh.silver_items),
                          (_customers, wh.bronze_customers, wh.silver_customers),
                          (_products, wh.bronze_products, wh.silver_products)):
        bronze.ingest_full(spark, extract(spark), b)
        silver.refresh_full(spark, b, s)
    gold.upsert_fact(spark, wh)
    gold.refresh_dimensions_gold(spark, wh)
    return wh, counts, merges, after_day1


def test_bronze_days(built):
    _, counts, _, _ = built
    assert counts == [6, 2, 0]


def test_silver_orders_after_each_day(spark, built):
    wh, _, merges, after_day1 = built
    assert after_day1 == [("o1", "2017-05-01 08:00:00"), ("o2", "2017-05-01 23:59:59"),
                          ("o4", "2017-05-01 14:00:00")]
    assert (merges[1]["updated"], merges[1]["inserted"]) == (1, 1)
    rows = _ids(table_scan(spark, wh.silver_orders), "order_id", "customer_id", "purchase_date")
    assert rows == [("o1", "c1", dt.date(2017, 5, 1)), ("o2", "c2", dt.date(2017, 5, 1)),
                    ("o4", "c2", dt.date(2017, 5, 2)), ("o5", "c9", dt.date(2017, 5, 2))]


def test_silver_full_loads(spark, built):
    wh = built[0]
    assert [table_scan(spark, t).count() for t in (wh.silver_items, wh.silver_customers, wh.silver_products)] == [5, 2, 2]


def test_fact_and_second_run(spark, built):
    wh = built[0]
    fact = table_scan(spark, wh.fact_sales)
    assert _ids(fact, "order_id", "order_item_id") == [("o1", 1), ("o1", 2), ("o4", 1), ("o5", 1)]
    rows = fact.collect()
    assert sum(r["item_value"] for r in rows) == 52.5
    assert sum(r["freight_value"] for r in rows) == 5.5
    before = _ids(fact, "order_id", "order_item_id", "item_value", "purchase_date")
    gold.upsert_fact(spark, wh)
    assert _ids(table_scan(spark, wh.fact_sales), "order_id", "order_item_id", "item_value", "purchase_date") == before


def test_merge_keyed_on_order_and_product_is_refused(spark, built):
    wh = built[0]
    fact = table_scan(spark, wh.fact_sales)
    by_product = Table(wh.fact_sales.path, wh.fact_sales.schema, ("order_id", "product_id"), "purchase_date")
    with pytest.raises(MergeCardinalityError):
        upsert_table(spark, fact, by_product)


def test_flagship_over_the_star(spark, built):
    wh = built[0]
    out = reports.sales_by_state_category(table_scan(spark, wh.fact_sales), table_scan(spark, wh.dim_customers),
                                          table_scan(spark, wh.dim_products))
    assert _ids(out, "state", "category", "n_items", "revenue", "freight") == sorted(
        [("SP", "livros", 2, 20.0, 2.0), ("PE", None, 1, 25.5, 3.0), (None, None, 1, 7.0, 0.5)], key=repr)


def test_empty_loads(spark, built, folder):
    wh = built[0]
    empty = spark.createDataFrame([], landing.CUSTOMERS)
    assert bronze.ingest_full(spark, empty, wh.bronze_customers) == 0
    assert table_scan(spark, wh.bronze_customers).count() == 3
    side = Warehouse(folder)
    bronze.ingest_full(spark, spark.createDataFrame([(None, "u", "1", "x", "y", X)], landing.CUSTOMERS),
                       side.bronze_customers)
    with pytest.raises(EmptyBatchError):
        silver.refresh_full(spark, side.bronze_customers, wh.silver_customers)
    assert table_scan(spark, wh.silver_customers).count() == 2


def test_bronze_day_replace_lands_once(spark, folder):
    wh = Warehouse(folder)
    orders = _orders(spark)
    for _ in range(2):
        bronze.replace_orders_day(spark, orders, wh.bronze_orders, dt.date(2017, 5, 1))
    bronze.replace_orders_day(spark, orders, wh.bronze_orders, dt.date(2017, 5, 2))
    assert table_scan(spark, wh.bronze_orders).groupBy("purchase_date").count().orderBy("purchase_date").collect() \
        == [(dt.date(2017, 5, 1), 6), (dt.date(2017, 5, 2), 2)]


def test_missing_bronze_day_is_a_no_op(spark, folder):
    wh = Warehouse(folder)
    assert silver.upsert_orders_day(spark, wh, dt.date(2017, 5, 1))["source_rows"] == 0
    from layercake.sources.tables import exists
    assert not exists(spark, wh.silver_orders)
    assert bronze.ingest_orders_day(spark, _orders(spark), wh.bronze_orders, dt.date(2017, 5, 3)) == 0
    assert not exists(spark, wh.bronze_orders)
