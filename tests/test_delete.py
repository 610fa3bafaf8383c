"""Deleting listed rows. All rows are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from layercake.operators import merge
from layercake.sources.tables import Table, table_scan


@pytest.mark.parametrize("most", [1_000, 50])
def test_only_long_lists_shuffle_the_kept_rows(spark, folder, monkeypatch, most):
    plans = []

    def watched(df, table, rebalance=True):
        plans.append((rebalance, df._jdf.queryExecution().executedPlan().toString()))
        replace(df, table, rebalance)

    replace = merge.replace_partitions
    rows = spark.range(3_000).select(F.when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("k"), (F.col("id") % 11).alias("other"),
                                     F.date_add(F.lit("2020-01-01"), (F.col("id") % 5).cast("int")).alias("day"))
    table = Table(f"{folder}/t{most}", rows.schema, ("k",), "day")
    merge.upsert_table(spark, rows, table)
    monkeypatch.setattr(merge, "replace_partitions", watched)
    monkeypatch.setattr(merge, "BROADCAST_ROWS", most)
    ids = {"k": rows.where("k % 10 = 3").select("k"), "other": spark.createDataFrame([(4,), (None,)], "other long")}
    left = sorted(str(tuple(r)) for r in rows.where("not coalesce(k % 10 = 3, false) and other <> 4").collect())
    assert merge.delete_rows(spark, table, ids) == (3_000 - len(left), len(left))
    assert sorted(str(tuple(r)) for r in table_scan(spark, table).collect()) == left
    assert [rebalance for rebalance, _ in plans] == [most == 50]
    assert ("SortMergeJoin" in plans[0][1]) <= (most == 50)
