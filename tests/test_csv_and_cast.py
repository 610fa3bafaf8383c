"""CSV landing files and casting a batch to a target schema."""

from __future__ import annotations

from pyspark.sql import types as T

import datetime as dt
import os

import pytest

from layercake.operators.schema import SchemaMismatchError, cast_to_schema
from layercake.sources import landing
from layercake.sources.csv import csv_scan, malformed_rows, write_csv


def test_round_trip_keeps_text_nulls_and_empty_strings(spark, folder):
    # Awkward values made up for the test: commas, quotes, line breaks, blanks, accents.
    rows = [
        ("a,b", " x ", None, "", 'q"uote', "line\nbreak", dt.datetime(2017, 5, 1, 10, 0, 0, 123456)),
        ("São", "ção", "", None, "  ", "plain", None),
    ]
    schema = "c1 string, c2 string, c3 string, c4 string, c5 string, c6 string, t timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, f"{folder}/out")
    back = csv_scan(spark, f"{folder}/out", df.schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_malformed_rows_are_reported_with_a_reason(spark, folder):
    path = f"{folder}/bad"
    os.makedirs(path)
    with open(f"{path}/x.csv", "w") as f:
        # Broken lines made up for the test.
        f.write("a,b,t\n1,2,2017-05-01T10:00:00.000000\n1,2\n1,2,3,4\n5,6,notatime\n"
                '7,8,2017-05-01T10:00:00.000000\n"unclosed,2,2017-05-01T10:00:00.000000\n')
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()),
                           T.StructField("t", T.TimestampNTZType())])
    got = sorted((r["record"].split("\n")[0], r["reason"]) for r in malformed_rows(spark, path, schema).collect())
    assert got == [('"unclosed,2,2017-05-01T10:00:00.000000', "bad_quoting"), ("1,2", "ragged_row"),
                   ("1,2,3,4", "ragged_row"), ("5,6,notatime", "unparseable_value")]


def test_cast_to_schema(spark):
    text = spark.createDataFrame([("o1", "1", "2.5", "2017-05-01 10:00:00", "x")],
                                 "order_id string, order_item_id string, price string, shipping_limit_date string, extra string")
    from pyspark.sql import types as T
    target = T.StructType([T.StructField("price", T.DoubleType()), T.StructField("order_id", T.StringType()),
                           T.StructField("order_item_id", T.IntegerType()),
                           T.StructField("shipping_limit_date", T.TimestampNTZType())])
    out = cast_to_schema(text, target)
    assert out.columns == ["price", "order_id", "order_item_id", "shipping_limit_date"]
    assert tuple(out.first()) == (2.5, "o1", 1, dt.datetime(2017, 5, 1, 10, 0))
    with pytest.raises(SchemaMismatchError):
        cast_to_schema(text.withColumn("order_item_id", text["extra"]), target)
    with pytest.raises(SchemaMismatchError):
        cast_to_schema(text.drop("price"), target)


def test_landing_items_survive_text_and_back(spark):
    from tests.conftest import data_dir
    from pyspark.sql import functions as F
    items = landing.Landing(spark, data_dir("odd")).items
    text = items.select(*[F.col(c).cast("string").alias(c) for c in items.columns])
    back = cast_to_schema(text, landing.ORDER_ITEMS)
    assert back.exceptAll(items).isEmpty() and items.exceptAll(back).isEmpty()


def test_pipeline_over_csv_landing_equals_parquet_landing(spark, folder):
    from layercake.plans import reports, runs
    from layercake.sources.landing import CsvLanding, Landing
    from tests.conftest import data_dir

    parquet = Landing(spark, data_dir("odd"))
    for name in ("landing_orders", "landing_order_items", "landing_customers", "landing_products"):
        write_csv(parquet.read(name), f"{folder}/{name}")
    s_csv, s_pq = runs.star_of(CsvLanding(spark, folder)), runs.star_of(parquet)
    flag = lambda s: sorted(map(tuple, reports.sales_by_state_category(s.fact, s.dim_customers,
                                                                        s.dim_products).collect()), key=repr)
    assert flag(s_csv) == flag(s_pq)


def test_header_only_file_reads_empty_and_full_load_skips(spark, folder):
    from layercake.plans import bronze
    from layercake.plans.warehouse import Warehouse

    path = f"{folder}/customers"
    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as f:
        f.write(",".join(landing.CUSTOMERS.fieldNames()) + "\n")
    df = csv_scan(spark, path, landing.CUSTOMERS)
    assert df.count() == 0 and df.schema == landing.CUSTOMERS
    assert bronze.ingest_full(spark, df, Warehouse(folder).bronze_customers) == 0


def test_declared_schema_keeps_leading_zeros_that_inference_loses(spark, folder):
    path = f"{folder}/zips"
    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as f:
        f.write("customer_id,customer_zip_code_prefix\nc1,01310\nc2,50010\n")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("customer_id", T.StringType()),
                           T.StructField("customer_zip_code_prefix", T.StringType())])
    declared = sorted(r[1] for r in csv_scan(spark, path, schema).collect())
    inferred = sorted(r[1] for r in csv_scan(spark, path).collect())
    assert declared == ["01310", "50010"]
    assert inferred == [1310, 50010]


def test_ordinary_timestamps_are_read(spark, folder):
    from datetime import datetime

    from layercake.sources.csv import csv_scan

    with open(f"{folder}/times.csv", "w") as f:  # made-up rows in the layouts that exporting tools use
        f.write("id,t\n1,2017-09-19 09:45:35\n2,2017-09-19T09:45:35\n3,2017-09-19 09:45:35.25\n4,\n")
    got = csv_scan(spark, f"{folder}/times.csv", T.StructType([T.StructField("id", T.IntegerType()), T.StructField("t", T.TimestampNTZType())])).orderBy("id").collect()
    at = datetime(2017, 9, 19, 9, 45, 35)
    assert [r.t for r in got] == [at, at, at.replace(microsecond=250000), None]


def test_unclosed_quote_before_many_lines_is_reported(spark, folder):
    from layercake.sources.csv import malformed_rows

    with open(f"{folder}/open.csv", "w") as f:  # a deliberately broken file, made up for this test
        f.write('id,name\n1,a\n2,"never closed\n' + "".join(f"{i},b\n" for i in range(10_000)))
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "name", "more")])
    got = malformed_rows(spark, f"{folder}/open.csv", schema).collect()
    assert "bad_quoting" in {r.reason for r in got} and max(len(r.record) for r in got) > 50_000


def test_lines_merged_by_a_later_quote_are_reported(spark, folder):
    with open(f"{folder}/merged.csv", "w") as f:  # a deliberately broken file, made up for this test
        f.write('id,name\n1,a\n"2,never closed\n' + "".join(f"{i},b\n" for i in range(10_000)) + '3",c\n4,d\n')
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "name")])
    got = malformed_rows(spark, f"{folder}/merged.csv", schema, one_line=["id"]).collect()
    assert [r.reason for r in got] == ["merged_lines"] and len(got[0].record) > 50_000


def test_each_line_is_judged_on_its_own(spark):
    from layercake.sources.csv import malformed_lines

    lines = {  # made-up lines, sound and broken
        "a,2017-05-01 10:00:00,1": None, '"a,b",2017-05-01T10:00:00.25,1\r': None, '"say ""x""",,': None, "": None, '"",,': None,
        "id,t,n": "repeated_header", "a,2017-05-01 10:00:00": "ragged_row", "a,,1,2": "ragged_row", "a;2017-05-01 10:00:00;1": "ragged_row",
        '"a,2017-05-01 10:00:00,1': "bad_quoting", 'a"b",,1': "bad_quoting", 'a"b,,1': "bad_quoting",
        "a,2017-02-30 10:00:00,1": "unparseable_value", "a,,x": "unparseable_value"}
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("t", T.TimestampNTZType()), T.StructField("n", T.IntegerType())])
    got = malformed_lines(spark.createDataFrame([(x,) for x in lines], "line string"), schema).collect()
    assert {r.line: r.reason for r in got} == {k: v for k, v in lines.items() if v}
