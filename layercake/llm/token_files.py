"""Write token ids of documents to binary files in id order, and read any document back.

A file is little-endian 64-bit words: Simple-8b blocks, then the first word of each block, the
number of blocks and ``MAGIC``. A table beside the files says where each document lies, so a
reader fetches only the blocks that it needs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm import simple8b
from layercake.llm.storage import new_file, opened, stored
from layercake.llm.tokens import texts_encoder

MAGIC = int.from_bytes(b"TOKENS8B", "little")
FLUSH = 1024 * simple8b.BLOCK  # ids held by a task before they are packed and written


class TokenFile:
    """A file being written: ids go in, whole blocks go out."""

    def __init__(self, path: str):
        store, name = opened(path)
        store.create_dir(name.rpartition("/")[0], recursive=True)
        self.out, self.held, self.size, self.words, self.blocks = store.open_output_stream(name, compression=None), [], 0, 0, []

    def add(self, ids: bytes) -> None:
        self.held.append(ids)
        self.size += len(ids) // 4
        if self.size >= FLUSH:
            self.flush(self.size // simple8b.BLOCK * simple8b.BLOCK)

    def flush(self, upto: int) -> None:
        ids = np.frombuffer(b"".join(self.held), "<u4")
        for at in range(0, upto, FLUSH):
            words, starts = simple8b.pack(ids[at : min(at + FLUSH, upto)])
            self.out.write(words.tobytes())
            self.blocks.append(starts + self.words)
            self.words += len(words)
        self.held, self.size = [ids[upto:].tobytes()], len(ids) - upto

    def close(self) -> None:
        self.flush(self.size)
        starts = np.concatenate([*self.blocks, np.zeros(0, np.int64)])
        self.out.write(np.r_[starts.astype(np.uint64), np.uint64(len(starts)), np.uint64(MAGIC)].astype("<u8").tobytes())
        self.out.close()


class TokenReader:
    """Ranges of ids from a finished file; consecutive reads share a block buffer."""

    def __init__(self, path: str):
        store, name = opened(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        count, magic = np.frombuffer(self.file.read_at(16, size - 16), "<u8").tolist()
        if magic != MAGIC:
            raise ValueError(f"{path} isn't a finished token file")
        self.starts = np.frombuffer(self.file.read_at(8 * count, size - 16 - 8 * count), "<u8").astype(np.int64)
        self.starts = np.r_[self.starts, (size - 16 - 8 * count) // 8]
        self.first, self.ids = 0, np.zeros(0, np.uint32)

    def read(self, start: int, n: int) -> np.ndarray:
        """Ids ``start`` to ``start + n`` of the file."""
        if start < self.first or start + n > self.first + len(self.ids):
            a = start // simple8b.BLOCK
            b = min(len(self.starts) - 1, max(-(-(start + n) // simple8b.BLOCK), a + FLUSH // simple8b.BLOCK))
            at, end = self.starts[a], self.starts[b]
            words = np.frombuffer(self.file.read_at(int(8 * (end - at)), int(8 * at)), "<u8")
            self.first, self.ids = a * simple8b.BLOCK, simple8b.unpack(words).astype("<u4")
        return self.ids[start - self.first : start - self.first + n]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Encode every text, add ``end_id`` and write the ids to files in ``folder``, in order of id_col.

    Returns the table of documents: id, file, at (the document's first id in its file), start
    (ids of all documents before it) and n_tokens. A null text is empty and holds the end id
    alone. Rows with equal ids stand side by side in an order set by their texts, those without one come first.
    Other columns are ignored, whatever their names.
    """
    end = np.array([end_id], "<u4").tobytes()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, path, at, out = texts_encoder(tokenizer), new_file(folder, ".ids"), 0, None
        for batch in batches:
            out, sizes = out or TokenFile(path), []
            for ids in encode(batch.column(1)):
                out.add(ids + end)
                sizes.append(len(ids) // 4 + 1)
            ends = at + np.cumsum(np.array(sizes, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([path] * len(sizes), pa.string()), pa.array(np.full(len(sizes), TaskContext.get().partitionId(), np.int32)),
                 pa.array(ends - sizes), pa.array(np.array(sizes, np.int64))], ["id", "file", "part", "at", "n_tokens"])
            at = int(ends[-1]) if len(ends) else at
        if out:
            out.close()

    found = stored(rows.repartitionByRange(parts, "id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text")).mapInArrow(
        write, f"id {rows.schema['id'].dataType.simpleString()}, file string, part int, at long, n_tokens long"), "token-index")
    files = found.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per file
    before = files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return found.join(F.broadcast(before), "part").select("id", "file", "at", (F.col("before") + F.col("at")).alias("start"), "n_tokens")


def read_token_files(index: DataFrame, with_ids: bool = False) -> DataFrame:
    """Read documents of ``write_token_files`` back: its columns, ids_crc32 and, if asked for, ids."""

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, reader = None, None
        for part in parts:
            sums, all_ids = [], []
            for file, at, n in zip(part["file"], part["at"], part["n_tokens"], strict=True):
                if file != path:
                    path, reader = file, TokenReader(file)
                ids = reader.read(at, n)
                sums.append(zlib.crc32(ids.tobytes()))
                all_ids += [ids.astype(np.int64)] * with_ids
            part["ids_crc32"] = np.array(sums, np.int64)
            if with_ids:
                part["ids"] = all_ids
            yield part

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in index.schema)
    return index.repartition("file").sortWithinPartitions("file", "at").mapInPandas(read, kinds + ", ids_crc32 long" + ", ids array<long>" * with_ids)
