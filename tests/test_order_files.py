"""Order files line by line, against a plain reader of single characters. All lines are made up."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from layercake.plans import order_files
from layercake.plans.warehouse import Warehouse
from layercake.sources.csv import bad_quoting, split_line
from layercake.sources.tables import table_scan

TIME = "2017-05-01 10:00:00"


def fields_of(line):
    """The fields of a line, or None if its quotes are wrong."""
    fields, at = [], 0
    while True:
        if line[at : at + 1] == '"':
            text, at = "", at + 1
            while line[at : at + 1] != '"' or line[at + 1 : at + 2] == '"':
                if at >= len(line):
                    return None
                text, at = text + line[at], at + (2 if line[at] == '"' else 1)
            at += 1
        else:
            end = at
            while end < len(line) and line[end] != ",":
                end += 1
            text, at = line[at:end] or None, end
            if '"' in (text or ""):
                return None
        fields.append(text)
        if at == len(line):
            return fields
        if line[at] != ",":
            return None
        at += 1


def test_fields_equal_a_plain_reader(spark):
    rnd = random.Random(5)
    lines = ["".join(rnd.choices('ab",\u0001 ', (2, 1, 6, 3, 1, 1), k=rnd.randrange(14))) for _ in range(4000)]
    lines.append('"' + 'x""' * 20000 + '",' + "y" * 100000)
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    got = rows.select("line", F.when(~bad_quoting(F.col("line")), split_line(F.col("line"))).alias("fields")).collect()
    assert [(r.line, r.fields) for r in got] == [(x, fields_of(x)) for x in lines]


@pytest.mark.parametrize("line,reason", [
    (f"o,c,s,{TIME},,,,", None), (f'o,"c ""x"", y","",{TIME.replace(" ", "T")}.25, ,,,\r', None),
    (f'o,c"d,s,{TIME},,,,', "bad_quotes"), (f'o,c,"s,{TIME}', "bad_quotes"), (f"o,c,s,{TIME},,,", "field_count"),
    ("o,c,s,,,,,", "bad_time"), ("o,c,s,2017-02-30 10:00:00,,,,", "bad_time"), (f"o,c,s,{TIME},soon,,,", "bad_time"),
    (f"o,c,s,{TIME}.1234567,,,,", "bad_time"),
])
def test_reasons(spark, line, reason):
    row = order_files.read_order_lines(spark.createDataFrame([("f", 2, line)], "source_file string, line_no long, line string")).first()
    assert row.reject_reason == reason
    assert (row.order_id is None and row.order_purchase_timestamp is None) == (reason is not None)


def test_lines_go_to_bronze_or_quarantine(spark, folder):
    lines = [f'o,"a, ""b""","",{TIME}.5,,,,\r', "broken", " \t", "", None, "broken"]
    wh = Warehouse(folder)
    rows = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "source_file string, line_no long, line string")
    assert order_files.ingest_order_lines(spark, rows, wh) == {"accepted": 1, "rejected": 2}
    row = table_scan(spark, wh.order_lines).first()
    assert (row.customer_id, row.order_status, row.order_purchase_timestamp) == ('a, "b"', "", datetime(2017, 5, 1, 10, 0, 0, 500000))
    assert sorted(map(tuple, table_scan(spark, wh.rejected_lines).collect())) == [("f", 1, "broken", "field_count"), ("f", 5, "broken", "field_count")]


def test_every_line_is_read_once(spark, folder):
    reads = spark.sparkContext.accumulator(0)

    def count(line):
        reads.add(1)
        return line

    counted = F.udf(count, "string").asNondeterministic()  # else one pass may call it more than once

    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(["a,b,c,2018-01-01 10:00:00,,,,", "broken"] * 5)],
                                  "source_file string, line_no long, line string").coalesce(1)
    counts = order_files.ingest_order_lines(spark, lines.withColumn("line", counted("line")), Warehouse(folder))
    assert counts == {"accepted": 5, "rejected": 5}
    assert reads.value == 10
