"""From raw documents to packed training sequences, a stage at a time.

Every stage takes (spark, docs, folder of tables) and returns the documents that it keeps. Its
result is written before the next stage reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm import decontamination, line_dedup, ngram_join, packing, toxicity
from layercake.llm.storage import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _counted(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are toxic with a probability of 0.7 or more, as learned from the labels."""
    labelled = toxicity.with_labels(docs.select("doc_id", "text"), _table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id")
    return toxicity.score(docs, toxicity.fit(labelled), score_col="toxicity").where("toxicity < 0.7").drop("toxicity")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete runs of lines of 50 words or more that occurred before, and documents of which nothing is left."""
    left = line_dedup.dedup_lines(docs).where(r"removed_lines = 0 or text rlike '[^\\s]'")
    return _counted(left.drop("removed_lines", "removed_words"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of every group of near copies: that of the smallest id, or one without an id if none has any.

    Ids may repeat or be missing, so rows are told apart by id and text; equal ones count as one document.
    """
    keyed = docs.withColumn("row_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash")))
    groups = ngram_join.near_copy_groups(keyed, "row_key", with_links=False)
    copies = groups.where("row_key <> component_id").select("row_key").distinct()
    return keyed.join(copies, "row_key", "left_anti").dropDuplicates(["row_key"]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out benchmark passages, and drop documents that are mostly such passages."""
    return _counted(decontamination.decontaminate(docs, _table(spark, folder, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document's tokens their place in sequences of 2,048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed sequences."""
    docs = _table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
