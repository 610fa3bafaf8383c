"""Connected components of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b: long) with the smallest node it is connected to.

    Returns (node, label). Alternates two steps until nothing changes: every node hands its
    smallest neighbour to its larger ones, then to its smaller ones. The links shrink to one
    star per component in about log(longest path) turns. Null ends and loops are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(
            links.join(lowest, "a").select(F.explode(F.array(
                F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
            .select("x.*").where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        links.select("b", F.col("b").alias("label")).distinct())
