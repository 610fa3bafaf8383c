"""Shuffle rows into shards of equal row counts by a permutation of their row numbers.

Rows are numbered in key order. A Feistel network permutes the numbers: each round shifts one
half by a hash of the other, which can be undone and so is one to one. Its range is a little
larger than the number of rows; a result beyond the last row is permuted again until it is
within (cycle walking). Shard and slot follow from the permuted number, so the place of any row
is known from its number, the number of rows and the seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.storage import stored

ROUNDS = 6
WALKS = 16


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """The place from 0 to ``rows - 1`` of row ``number`` in a shuffle that ``seed`` determines.

    Fewer than one number in sqrt(rows) needs another walk, and no walk is longer than the range
    exceeds ``rows``, so WALKS of them suffice for any table; a row beyond that is an error.
    """
    a = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    b = max(1, -(-rows // a))
    keys = F.array(*(F.lit(seed * ROUNDS + i).cast("long") for i in range(ROUNDS)))

    def turn(halves: Column, key: Column) -> Column:
        left = F.pmod(halves["l"] + F.pmod(F.xxhash64(halves["r"], key), F.lit(a)), F.lit(a)).cast("long")
        return F.struct(left.alias("l"), halves["r"].alias("r"), key.alias("k"))

    def other(halves: Column) -> Column:
        right = F.pmod(halves["r"] + F.pmod(F.xxhash64(halves["l"], halves["k"] + 1_000_003), F.lit(b)), F.lit(b)).cast("long")
        return F.struct(halves["l"].alias("l"), right.alias("r"), halves["k"].alias("k"))

    def network(x: Column) -> Column:
        start = F.struct((x % a).cast("long").alias("l"), F.floor(x / a).cast("long").alias("r"), F.lit(0).cast("long").alias("k"))
        return F.aggregate(keys, start, lambda s, k: other(turn(s, k)), lambda s: s["l"] + s["r"] * a)

    found = F.aggregate(F.array_repeat(F.lit(0), min(WALKS, a * b - rows)), network(number.cast("long")),
                        lambda x, _: F.when(x < rows, x).otherwise(network(x))) if a * b > rows else network(number.cast("long"))
    return F.when(found < rows, found).otherwise(F.raise_error(F.lit("a row number needs more walks")).cast("long"))


def numbered(rows: DataFrame, *order: str, name: str = "row_number") -> DataFrame:
    """Number all rows from 0 in the order of some columns, without bringing them into one task.

    Rows equal in these columns are numbered in any order. Ranges of rows are sorted apart; the
    rows before each range are added up from one count per range.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(parts, *order, "_tie")
                    .withColumn("_part", F.spark_partition_id()), "numbered")
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))  # one row per range
    return (ranged.join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_before") + F.row_number().over(Window.partitionBy("_part").orderBy(*order, "_tie")) - 1)
            .drop("_tie", "_part", "_before"))


def assign_shards(rows: DataFrame, *order: str, shards: int, seed: int = 0) -> DataFrame:
    """Add row_number, shard (from 0) and slot (from 0, without gaps) to every row.

    Shards differ by one row at most. The result depends on the rows, ``order`` and ``seed`` only,
    not on how the table is split; rows equal in all of ``order``, nulls included, may swap
    places. An empty table stays empty. Columns of ``rows`` must not have the names added here,
    nor begin with an underscore.
    """
    ranked = numbered(rows, *order)
    place = permuted(F.col("row_number"), ranked.count(), seed)
    return (ranked.withColumn("_place", place).withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long")).drop("_place"))
