"""One function of (spark, folder of tables) per training-data job, over whole tables.

Each reads its table, applies the operator with production parameters and returns the full
result with plain keys, counts and checksums in place of bulky values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm import decontamination, fill_in_middle, line_dedup, ngram_join, packing, sharding, token_files, toxicity, trie_bpe, url_filter, vector_search, warc
from layercake.session import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the group of near copies that each belongs to and its number of links."""
    return ngram_join.near_copy_groups(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words and items of the benchmark that each repeats."""
    return decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("items")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their toxicity, learned from two thirds of the labels; the rest are held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit(toxicity.with_labels(docs.where(~held_out), labels, "doc_id").select("text", "toxic"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as read back from files of token ids, with their place in the token stream."""
    index = token_files.write_token_files(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), run_dir(spark, "tokens"))
    return token_files.read_token_files(index).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents cut and packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with the host and path of their URL and whether it is allowed or blocked."""
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/"), url_filter.Rule("block", "example.org", "/en/1"),
             url_filter.Rule("allow", "com", "/fr/"), url_filter.Rule("block", "com", "/de/")]
    return url_filter.judge(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their place in 40 shuffled shards of equal row counts."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = _table(spark, folder, "documents").select("doc_id", (F.length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return sharding.assign_shards(rows, "doc_id", "text_crc32", "size", shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without runs of lines of 50 words or more that occurred before."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select("doc_id", "removed_lines", "removed_words", "text")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and found again through the capture index."""
    pages = _table(spark, folder, "pages")
    archive = warc.write_archive(pages, run_dir(spark, "archive"), "page_id", "url", "html", min_revisit=1000)
    captures = warc.look_up(archive, pages.select("url"))
    return warc.read_captures(captures).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the number and a digest of their token ids, and a digest of the text decoded from them."""
    path = _tokenizer("byte_bpe_50k.json")
    encoded = _table(spark, folder, "documents").select("doc_id", trie_bpe.encode("text", path).alias("ids"))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(trie_bpe.decode("ids", path), 256).alias("decoded_sha256"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their cuts for fill-in-the-middle training and digests of the new text and of the one restored from it."""
    cut = _table(spark, folder, "documents").select("doc_id", fill_in_middle.fill_in_middle("text", "doc_id").alias("cut")).select("doc_id", "cut.*")
    return cut.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                      F.sha2(fill_in_middle.restored("text", "form"), 256).alias("restored_sha256"))
