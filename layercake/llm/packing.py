"""Pack tokenised documents into sequences of a fixed length: best-fit decreasing over all of them.

Pieces of one length are interchangeable, so the packing is decided on the number of pieces of
each length, which is a table of at most ``capacity`` rows however many documents there are. A
segment tree over remaining capacities finds the tightest open sequence; equal sequences are
filled in one step. The plan is a short list of placements, by which every piece finds its own
sequence and offset from its length and its number among pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.storage import stored
from layercake.llm.tokens import texts_encoder


class Placement(NamedTuple):
    """Pieces ``first`` and up of a length go to sequences from ``sequence`` on, ``each`` per sequence."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


class OpenSequences:
    """Groups of equally filled sequences by remaining capacity, under a segment tree."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.groups: list[list[tuple[int, int]]] = [[] for _ in range(self.size)]
        self.filled = [False] * (2 * self.size)

    def _mark(self, room: int) -> None:
        at, self.filled[self.size + room] = (self.size + room) // 2, bool(self.groups[room])
        while at:
            self.filled[at] = self.filled[2 * at] or self.filled[2 * at + 1]
            at //= 2

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.groups[room].append((first, count))
            self._mark(room)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove the tightest group with room for ``length``: (room, first sequence, count)."""
        at = self.size + length
        while not self.filled[at]:
            while at & 1:  # no subtree to the right below this parent
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.filled[2 * at] else 2 * at + 1
        room = at - self.size
        found = self.groups[room].pop()
        self._mark(room)
        return room, *found


def best_fit(counts: dict[int, int], capacity: int) -> tuple[list[Placement], int]:
    """Best-fit decreasing for ``counts`` pieces of each length: the placements and the number of sequences."""
    tree, plan, used = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        done, total = 0, counts[length]
        while done < total:
            room, sequence, count = tree.take(length) or (capacity, used, total)
            each = room // length
            full, rest = divmod(min(total - done, each * count), each)
            plan.append(Placement(length, done, each, sequence, capacity - room))
            tree.add(room - each * length, sequence, full)
            if rest:
                tree.add(room - rest * length, sequence + full, 1)
            if sequence == used:
                used += full + bool(rest)
            else:
                tree.add(room, sequence + full + bool(rest), count - full - bool(rest))
            done += full * each + rest
    return plan, used


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Give every document a place in sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; only one longer than ``capacity`` is cut, into
    pieces of that length and a rest. Returns a row per piece: id_col, piece, start (tokens of
    the document before it), length, ids_crc32, sequence_id, offset and, if ``with_ids``, its
    ``ids``. Null texts count as empty, so they hold the end id alone. Repeated rows, equal or
    null ids are packed one by one; other columns are ignored, whatever their names.
    """
    end = np.array([end_id], "<u4").tobytes()
    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    fields = ["id", "piece", "start", "length", "ids_crc32", "part", "nth"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, part = texts_encoder(tokenizer), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for row, ids in enumerate(encode(batch.column(1))):
                tokens = ids + end
                for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    own = tokens[at : at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((row, piece, at // 4, length, zlib.crc32(own), part, seen[length], *([np.frombuffer(own, "<u4")] * with_ids)))
                    seen[length] += 1
            columns = [list(x) for x in zip(*rows, strict=True)] or [[] for _ in fields]
            kinds = [None, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())), *(pa.array(c, k) for c, k in zip(columns[1:], kinds[1:], strict=False))], fields)

    kind = ids.schema["id"].dataType.simpleString()
    pieces = stored(ids.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long" + ", ids array<int>" * with_ids), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = by_part.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    plan, _ = best_fit({r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    table = np.array(plan, np.int64).reshape(-1, 5)
    shared = docs.sparkSession.sparkContext.broadcast(table[np.lexsort((table[:, 1], table[:, 0]))])

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rules = shared.value
        keys = (rules[:, 0] << 44) + rules[:, 1]
        for part in parts:
            nth = part["nth"].to_numpy() + part["before"].to_numpy()
            rule = rules[np.searchsorted(keys, (part["length"].to_numpy() << 44) + nth, "right") - 1]
            own = nth - rule[:, 1]
            part["sequence_id"] = rule[:, 3] + own // rule[:, 2]
            part["offset"] = rule[:, 4] + own % rule[:, 2] * rule[:, 0]
            yield part.drop(columns=["part", "nth", "before"])

    more = ", ids array<int>" * with_ids
    placed = pieces.join(earlier, ["length", "part"]).select(*fields, "before").mapInPandas(
        place, f"id {kind}, piece int, start long, length long, ids_crc32 long{more}, sequence_id long, offset long")
    return placed.select(F.col("id").alias(id_col), *placed.columns[1:])
