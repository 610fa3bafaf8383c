"""Delete runs of lines that occurred before, in the same or another document.

All lines that occur more than once form sequences of line ranks. Prefix doubling sorts their
suffixes: ranks of 1, 2, 4, ... lines are numbered in order from pairs of ranks of half the
length. Suffixes with a common prefix form an interval of that order. A run counts as repeated
from ``min_words`` words on, so doubling ends when prefixes hold that many, however long the
repeated runs are; longer runs are covered by the shortest sufficient prefixes in them. In every
interval the first occurrence stays and the lines of the others are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.sharding import numbered
from layercake.llm.spans import LINES, SPACED, portions, spans
from layercake.llm.storage import stored


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines with words: hashes, starts, ends, numbers of words, and each text's first line and first byte."""
    lines, words = spans(texts, LINES), spans(texts, SPACED)
    sizes = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
    some = sizes > 0
    first = np.r_[0, np.cumsum(some)][lines.first]
    return lines.hashes[some], lines.starts[some], lines.ends[some], sizes[some], first, lines.offsets


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Later copies of runs of at least ``min_words`` words in docs (id, doc, text): doc, first line, lines."""
    kind = docs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2):
            hashes, _, _, sizes, first, _ = _lines(batch.column(2))
            counts = np.diff(first)
            owner = pa.array(np.repeat(np.arange(len(counts)), counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(np.arange(len(hashes)) - np.repeat(first[:-1], counts)),
                 pa.array(hashes.view(np.int64)), pa.array(sizes.astype(np.int64))], ["id", "doc", "line", "hash", "words"])

    lines = docs.select("id", "doc", "text").mapInArrow(cut, f"id {kind}, doc long, line long, hash long, words long").dropDuplicates(["doc", "line"])
    lines = stored(lines, "lines")
    often = lines.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    in_doc = Window.partitionBy("doc").orderBy("line")
    in_run = Window.partitionBy("doc", "run").orderBy("line")
    lines = (lines.join(often, "hash").withColumn("run", F.col("line") - F.row_number().over(in_doc))
             .withColumn("upto", F.sum("words").over(in_run)).withColumn("from", F.col("upto") - F.col("words")))
    # The fewest lines from each line on, and up to it, that hold min_words words.
    ahead = Window.partitionBy("doc", "run").orderBy("from").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy("doc", "run").orderBy("upto").rangeBetween(1 - min_words, 0)
    lines = lines.withColumns({
        "next": F.when(F.max("upto").over(ahead) - F.col("from") >= min_words, F.count("*").over(ahead)),
        "last": F.when(F.col("upto") - F.min("from").over(behind) >= min_words, F.count("*").over(behind))})
    whole = F.max("upto").over(Window.partitionBy("doc", "run"))
    lines = stored(lines.withColumn("whole", whole).where(F.col("whole") >= min_words)
                   .select("id", "doc", "line", "next", "last", F.array("hash").alias("ranks")), "repeated-lines")
    longest = lines.agg(F.max(F.greatest("next", "last"))).first()[0] or 0

    ranks, size = lines.select("doc", "line", "ranks"), 1
    while 2 * size <= longest:
        after = F.lead(F.struct("line", F.element_at("ranks", -1).alias("rank")), size).over(in_doc)
        pairs = ranks.withColumn("after", after).withColumns({
            "a": F.element_at("ranks", -1), "b": F.when(F.col("after.line") == F.col("line") + size, F.col("after.rank"))}).drop("after")
        order = numbered(pairs.where("a is not null and b is not null").select("a", "b").distinct(), "a", "b", name="rank")
        ranks = stored(pairs.join(order, ["a", "b"], "left").select("doc", "line", F.concat("ranks", F.array("rank")).alias("ranks")), "ranks")
        size *= 2

    windows = (lines.where("next is not null").select("id", "doc", "line", F.col("next").alias("n"))
               .union(lines.where("last is not null").select("id", "doc", F.col("line") - F.col("last") + 1, "last")).distinct()
               .withColumn("level", F.floor(F.log2("n")).cast("int")).withColumn("tail", F.col("line") + F.col("n") - F.expr("shiftleft(1L, level)")))
    rank = F.element_at("ranks", F.col("level") + 1)
    windows = (windows.join(ranks, ["doc", "line"]).withColumn("a", rank).drop("ranks")
               .join(ranks.withColumnRenamed("line", "tail"), ["doc", "tail"]).withColumn("b", rank).select("id", "doc", "line", "n", "a", "b"))
    place = F.struct("id", "doc", "line")
    windows = stored(windows, "windows")
    first = windows.groupBy("n", "a", "b").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    return windows.join(first, ["n", "a", "b"]).where(place > F.col("first")).select("doc", "line", "n")


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Delete every run of lines of at least ``min_words`` words that occurred before.

    Documents are in order of id_col, null first; the first copy of a run stays. Lines must be
    equal byte for byte; those without a word are passed over when runs are compared. All rows
    and columns are kept, with the shortened text, and ``removed_lines`` and ``removed_words`` are
    added (or replaced). A text without repeated runs comes back unchanged, null included. Rows equal in id
    and text are the same document and are treated alike.
    """
    docs = docs.drop("removed_lines", "removed_words")
    key = F.xxhash64(F.col(id_col).cast("string"), F.col(text_col))
    runs = repeated_runs(docs.select(F.col(id_col).alias("id"), key.alias("doc"), F.col(text_col).alias("text")), min_words)
    found = stored(runs.groupBy("doc").agg(F.collect_set(F.struct("line", "n")).alias("_runs")).withColumnRenamed("doc", "_doc"), "runs")
    # Always a merge join: the table of runs grows with the documents, so it is never broadcast.
    joined = docs.withColumn("_doc", key).join(found.hint("merge"), "_doc", "left").drop("_doc")
    at = joined.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, at):
            runs, texts = batch.column(batch.num_columns - 1), batch.column(at)
            gone = np.zeros((2, batch.num_rows), np.int64)
            hit = np.flatnonzero(runs.is_valid().to_numpy(zero_copy_only=False))
            if len(hit):
                own = texts.take(pa.array(hit))
                _, starts, ends, sizes, first, offsets = _lines(own)
                new = texts.to_pylist()
                for k, i in enumerate(hit.tolist()):
                    drop = np.zeros(first[k + 1] - first[k], bool)
                    for run in runs[i].as_py():
                        drop[run["line"] : run["line"] + run["n"]] = True
                    data, left, parts = new[i].encode(), 0, []
                    for j in np.flatnonzero(drop) + first[k]:
                        parts.append(data[left : starts[j] - offsets[k]])
                        left = int(ends[j] - offsets[k]) + 1  # with its line break
                    new[i] = b"".join([*parts, data[left:]]).decode()
                    gone[:, i] = drop.sum(), sizes[first[k] : first[k + 1]][drop].sum()
                texts = pa.array(new, texts.type)
            columns = [texts if i == at else batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, gone)], [*batch.schema.names[:-1], "removed_lines", "removed_words"])

    schema = docs.withColumns({"removed_lines": F.lit(0).cast("long"), "removed_words": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(cut, schema)
