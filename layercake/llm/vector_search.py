"""Nearest neighbours by inner product from one-bit codes with error bounds.

Vectors are turned by a random rotation and keep one sign bit per dimension, their length and
the inner product of code and vector. From these the inner product with a query is estimated
without bias, with a bound on the error that holds with high probability. Vectors whose upper
bound reaches the k-th best lower bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.storage import stored

BLOCK, QUERY_BLOCK = 4096, 1024
_CODED = "dim int, n int, block long, ids binary, vectors binary, codes binary, scales binary, errors binary"


def rotation(dim: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.Generator(np.random.PCG64(seed)).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray, epsilon: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, and what scales a code's product with a query to the estimate and to its error."""
    dim = vectors.shape[1]
    lengths = np.linalg.norm(vectors, axis=1)
    turned = vectors @ turn.T / lengths[:, None]
    fit = np.abs(turned).sum(1) / np.sqrt(dim)  # inner product of the unit vector and its code
    errors = lengths * np.sqrt(np.maximum(1 - fit**2, 0)) / fit * epsilon / np.sqrt(max(dim - 1, 1))
    return np.packbits(turned > 0, axis=1), lengths / (fit * np.sqrt(dim)), errors


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, codes: np.ndarray,
                 scales: np.ndarray, errors: np.ndarray, turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of a block for each query: query ids, vector ids and exact products."""
    signs = np.unpackbits(codes, axis=1, count=vectors.shape[1]).astype(np.float32) * 2 - 1
    estimates = (queries @ turn.T).astype(np.float32) @ signs.T * scales.astype(np.float32)
    margins = np.linalg.norm(queries, axis=1).astype(np.float32)[:, None] * errors.astype(np.float32)
    own = query_ids[:, None] == ids
    lower = np.where(own, -np.inf, estimates - margins)
    least = np.partition(lower, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(query_ids[:0], ids[:0], np.zeros(0))]
    for i, hits in enumerate((estimates + margins >= least[:, None]) & ~own):
        near = np.flatnonzero(hits)
        exact = np.einsum("ij,j->i", vectors[near], queries[i])
        best = np.lexsort((ids[near], -exact))[:k]
        out.append((np.full(len(best), query_ids[i]), ids[near][best], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            epsilon: float = 2.5, seed: int = 0) -> DataFrame:
    """The k vectors of largest inner product for every row that ``is_query`` selects.

    Returns query_id, rank (from 1), vec_id and score (the exact product in double precision),
    best first, ties by smaller id. A row isn't its own neighbour, nor are others with its id;
    a repeated query row is asked once, repeated neighbours count apart. Rows without an id and vectors that are null, empty,
    zero or hold null or non-finite numbers take no part; vectors are compared within their
    dimension. ``epsilon`` widens the error bounds: higher finds more and compares more. Queries
    and vectors meet in blocks, so no task holds more than one block of each. Other columns are
    ignored, whatever their names.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = rows.where("id is not null and size(v) > 0").where(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))

    names = [x.split()[0] for x in _CODED.split(", ")]
    schema = pa.schema([(c, pa.int32() if c in ("dim", "n") else pa.int64() if c == "block" else pa.binary()) for c in names])

    def blocks(size: int, coded: bool):
        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number = count(TaskContext.get().partitionId() << 32)

            def row(dim: int, ids: np.ndarray, own: np.ndarray) -> pd.DataFrame:
                more = [x.tobytes() for x in encode(own, rotation(dim, seed), epsilon)] if coded else [b""] * 3
                return pd.DataFrame([(dim, len(ids), next(number), ids.tobytes(), own.tobytes(), *more)], columns=names)

            held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
            for batch in batches:
                lists = batch.column(1)
                dims, flat, ids = lists.value_lengths().to_numpy(), lists.flatten().to_numpy(), batch.column(0).to_numpy()
                ends = np.cumsum(dims)
                for dim in np.unique(dims).tolist():
                    own = dims == dim
                    values = flat[(ends[own] - dim)[:, None] + np.arange(dim)]
                    old = held.pop(dim, [])
                    ids_now, values = np.concatenate([*(x[0] for x in old), ids[own]]), np.concatenate([*(x[1] for x in old), values])
                    full = len(ids_now) // size * size
                    for at in range(0, full, size):
                        yield pa.RecordBatch.from_pandas(row(dim, ids_now[at : at + size], values[at : at + size]), schema=schema)
                    held[dim] = [(ids_now[full:], values[full:])]
            for dim, [(ids, values)] in held.items():
                if len(ids):
                    yield pa.RecordBatch.from_pandas(row(dim, ids, values), schema=schema)

        return build

    def made(df: DataFrame, size: int, coded: bool, name: str) -> DataFrame:
        base = stored(df.select("id", "v").mapInArrow(blocks(size, coded), _CODED), "vectors")
        order = base.select("dim", "block", (F.row_number().over(Window.partitionBy("dim").orderBy("block")) - 1).alias(name))
        return base.join(order, ["dim", "block"]).drop("block")

    coded = made(rows, BLOCK, True, "b")
    asked = made(rows.where("query").dropDuplicates(["id", "v"]), QUERY_BLOCK, False, "q").select("dim", "q", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    blocks_of = lambda df, name: df.groupBy("dim").agg((F.max(name) + 1).alias(f"n_{name}"))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    pairs = (coded.join(blocks_of(asked, "q"), "dim").withColumn("q", spread("n_q"))
             .join(asked.join(blocks_of(coded, "b"), "dim").withColumn("b", spread("n_b")), ["dim", "q", "b"]))

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for r in part.itertuples():
                get = lambda data, kind=np.float64: np.frombuffer(data, kind)
                found = search_block(get(r.queries).reshape(-1, r.dim), get(r.query_ids, np.int64), get(r.vectors).reshape(-1, r.dim), get(r.ids, np.int64),
                                     get(r.codes, np.uint8).reshape(r.n, -1), get(r.scales), get(r.errors), rotation(r.dim, seed), k)
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.select("dim", "n", "ids", "vectors", "codes", "scales", "errors", "query_ids", "queries").mapInPandas(search, "query_id long, vec_id long, score double")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
