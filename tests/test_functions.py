"""Column expressions: purchase-time reading, durations and text folding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from layercake.functions.text import fold, is_blank
from layercake.functions.timestamps import hours_between, parse_purchase_time, purchase_date


def test_purchase_time_accepts_only_real_times_in_the_two_layouts(spark):
    cases = [
        (" 2017-05-01 10:00:00 ", dt.datetime(2017, 5, 1, 10, 0, 0)),
        ("\t2017-05-01T10:00:00\n", dt.datetime(2017, 5, 1, 10, 0, 0)),
        ("2017-02-30 00:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("2017-07-04T25:61:00", None),
        ("2018-13-01 00:00:00", None),
        ("31/05/2018 14:22", None),
        ("2017-5-1 10:00:00", None),
        ("2017-05-01 10:00:00.5", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "s string, want timestamp_ntz")
    got = df.select("want", parse_purchase_time("s").alias("got"), purchase_date("s").alias("day")).collect()
    for row in got:
        assert row["got"] == row["want"]
        assert row["day"] == (row["want"].date() if row["want"] else None)


def test_hours_between_is_exact_to_the_microsecond(spark):
    df = spark.sql("SELECT timestamp_ntz'2017-05-01 10:00:00' a, timestamp_ntz'2017-05-02 11:30:00.000001' b")
    assert df.select(hours_between("a", "b")).first()[0] == 91800000001 / 3_600_000_000


def test_fold_and_blank(spark):
    df = spark.createDataFrame([(" São Paulo ",), ("são paulo",), ("   ",), (None,)], "c string")
    rows = df.select(fold("c").alias("f"), is_blank("c").alias("b")).collect()
    assert [r["f"] for r in rows] == ["são paulo", "são paulo", "", None]
    assert [r["b"] for r in rows] == [False, False, True, False]
    assert df.select(F.count_if(is_blank("c"))).first()[0] == 1


def test_second_60_is_no_time(spark):
    from layercake.functions.timestamps import parse_purchase_time

    rows = spark.createDataFrame([("2017-05-01 23:59:60",), ("2017-05-01 23:60:00",), ("2017-05-01 24:00:00",), ("2017-05-01 23:59:59",)], "t string")
    assert [r[0] is None for r in rows.select(parse_purchase_time("t")).collect()] == [True, True, True, False]
