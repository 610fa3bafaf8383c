"""The keyed upsert: the merge contract, its persisted form and its summary."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.operators.merge import (
    MergeCardinalityError,
    check_cardinality,
    merge_rows,
    merge_summary,
    upsert_table,
)
from layercake.sources.tables import Table, table_scan

ACCOUNTS = "id_cliente bigint, nome string, status string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_two_day_account_merge(spark):
    # The two-row day 1 load and two-row day 2 batch of a customer-status table.
    day1 = spark.createDataFrame([(1, "João", "Ativo"), (2, "Maria", "Inativo")], ACCOUNTS)
    day2 = spark.createDataFrame([(1, "João", "Cancelado"), (3, "Carlos", "Ativo")], ACCOUNTS)
    after = merge_rows(day1, day2, ["id_cliente"])
    assert _rows(after) == [(1, "João", "Cancelado"), (2, "Maria", "Inativo"), (3, "Carlos", "Ativo")]
    assert merge_summary(day1, day2, ["id_cliente"]) == {
        "source_rows": 2, "updated": 1, "inserted": 1, "untouched": 1}


def test_source_null_replaces_value_and_null_key_never_matches(spark):
    target = spark.createDataFrame([(1, "a", "x"), (None, "n", "y")], ACCOUNTS)
    source = spark.createDataFrame([(1, None, "z"), (None, "n", "y")], ACCOUNTS)
    out = _rows(merge_rows(target, source, ["id_cliente"]))
    assert (1, None, "z") in out and (1, "a", "x") not in out
    assert out.count((None, "n", "y")) == 2


def test_cardinality(spark):
    target = spark.createDataFrame([(1, "a", "x")], ACCOUNTS)
    twice = spark.createDataFrame([(1, "a", "y"), (1, "a", "z")], ACCOUNTS)
    with pytest.raises(MergeCardinalityError):
        check_cardinality(target, twice, ["id_cliente"])
    new_twice = spark.createDataFrame([(5, "a", "y"), (5, "a", "z")], ACCOUNTS)
    check_cardinality(target, new_twice, ["id_cliente"])
    assert len(_rows(merge_rows(target, new_twice, ["id_cliente"]))) == 3


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", None])), max_size=6),
       st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["a", "c", None])), max_size=6))
def test_merging_twice_equals_merging_once(spark, target_rows, source_rows):
    schema = "k int, v string"
    target = spark.createDataFrame(list({k: (k, v) for k, v in target_rows}.values()), schema)
    source = spark.createDataFrame(list({k: (k, v) for k, v in source_rows}.values()), schema)
    once = merge_rows(target, source, ["k"])
    assert _rows(merge_rows(once, source, ["k"])) == _rows(once)


SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType()),
                       T.StructField("day", T.DateType())])


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(root, n)
                out[full] = os.stat(full).st_mtime_ns
    return out


def test_partitioned_upsert_moves_rows_and_leaves_other_days_alone(spark, folder):
    table = Table(f"{folder}/t", SCHEMA, ("k",), "day")
    d1, d2, d3 = date(2017, 5, 1), date(2017, 5, 2), date(2017, 5, 3)
    first = spark.createDataFrame([("a", "1", d1), ("b", "1", d1), ("c", "1", d2), ("m", "1", d3)], SCHEMA)
    assert upsert_table(spark, first, table)["inserted"] == 4
    day3_files = {p: m for p, m in _files(table.path).items() if "day=2017-05-03" in p}

    # 'c' moves from day 2 (which empties) to day 4; 'a' is updated in place; 'z' is new.
    d4 = date(2017, 5, 4)
    batch = spark.createDataFrame([("c", "2", d4), ("a", "2", d1), ("z", "1", d4)], SCHEMA)
    result = upsert_table(spark, batch, table)
    assert (result["updated"], result["inserted"]) == (2, 1)
    assert sorted(result["partitions"]) == [d1, d2, d4]
    want = [("a", "2", d1), ("b", "1", d1), ("c", "2", d4), ("m", "1", d3), ("z", "1", d4)]
    assert _rows(table_scan(spark, table)) == sorted(want, key=repr)
    assert {p: m for p, m in _files(table.path).items() if "day=2017-05-03" in p} == day3_files

    again = upsert_table(spark, batch, table)
    assert (again["updated"], again["inserted"]) == (3, 0)
    assert len(table_scan(spark, table).collect()) == 5


def test_unpartitioned_upsert_keeps_ids_missing_from_source(spark, folder):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])
    table = Table(f"{folder}/dim", schema, ("k",))
    upsert_table(spark, spark.createDataFrame([("a", "1"), ("b", "1")], schema), table)
    upsert_table(spark, spark.createDataFrame([("b", None), ("c", "1")], schema), table)
    assert _rows(table_scan(spark, table)) == [("a", "1"), ("b", None), ("c", "1")]


def test_merging_the_same_rows_again_writes_nothing(spark, folder):
    table = Table(f"{folder}/t", SCHEMA, ("k",), "day")
    rows = spark.createDataFrame([("a", "1", date(2017, 5, 1)), ("b", None, date(2017, 5, 2))], SCHEMA)
    upsert_table(spark, rows, table)
    before = _files(table.path)
    assert upsert_table(spark, rows, table) == {"source_rows": 2, "updated": 2, "inserted": 0, "partitions": []}
    assert _files(table.path) == before


@pytest.mark.parametrize("job", ["full load", "merge"])
def test_a_write_that_fails_midway_keeps_the_old_rows(spark, folder, job):
    from pyspark.sql import functions as F

    from layercake.sources.tables import overwrite_table

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])
    table = Table(f"{folder}/dim", schema, ("k",))
    upsert_table(spark, spark.createDataFrame([("a", "1"), ("b", "1")], schema), table)
    ids = spark.range(0, 1000, 1, 4)
    broken = ids.select(F.when(F.col("id") == 990, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id").cast("string")).alias("k"), F.lit("2").alias("v"))
    with pytest.raises(Exception, match="made to fail"):
        overwrite_table(broken, table) if job == "full load" else upsert_table(spark, broken, table, check=False)
    assert _rows(table_scan(spark, table)) == [("a", "1"), ("b", "1")]
    overwrite_table(spark.createDataFrame([("c", "3")], schema), table)
    assert _rows(table_scan(spark, table)) == [("c", "3")]


def test_keys_of_large_batches_stay_off_the_driver(spark, folder, monkeypatch):
    table = Table(folder + "/t", T.StructType([T.StructField("k", T.LongType()), T.StructField("day", T.DateType())]), ("k",), "day")
    rows = spark.range(150_000).select(F.col("id").alias("k"), F.lit("2018-01-01").cast("date").alias("day"))
    upsert_table(spark, rows.where("k < 10"), table)
    monkeypatch.setattr("layercake.operators.merge.F.broadcast", lambda df: pytest.fail("the keys were broadcast"))
    assert upsert_table(spark, rows, table)["updated"] == 10
    assert table_scan(spark, table).count() == 150_000


def test_tables_are_written_compactly(spark, folder):
    table = Table(folder + "/t", T.StructType([T.StructField("k", T.LongType())]), ("k",))
    upsert_table(spark, spark.range(5).toDF("k"), table)
    file = next(Path(table.path).rglob("*.parquet"))
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
