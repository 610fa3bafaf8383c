"""Hashes of every word or line of a column of texts, computed on whole Arrow batches.

A span is a longest run of bytes that the given alphabet contains. Its hash is a polynomial
over random 64-bit codes of its bytes, taken from running sums, so a batch needs a few numpy
passes and no loop over words. Two different spans get the same hash with a chance of about
2**-60.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20  # bytes hashed at once, so that the arrays stay small for long texts too
_BASE = 0x9E3779B97F4A7C15 | 5
_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Spans(NamedTuple):
    """Spans of a column: ``first[t]:first[t + 1]`` are those of text t."""

    hashes: np.ndarray
    starts: np.ndarray  # byte offsets in data
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # of the texts in data


def alphabet(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """Byte codes for ``spans``: separators get 0; A-Z count as a-z if ``fold_case``."""
    codes = _CODES.copy()
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


#: Words parted by white space, and words of ASCII letters, digits and all non-ASCII characters.
SPACED = alphabet(b" \t\n\x0b\x0c\r")
ALNUM = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()))
LINES = alphabet(b"\n", fold_case=False)


def _powers(n: int, known: dict[int, tuple[np.ndarray, np.ndarray]] = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    size = max(PIECE, 1 << (n - 1).bit_length())
    if size not in known:
        known.clear()
        known[size] = tuple(
            np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
            for base in (_BASE, pow(_BASE, -1, 2**64)))
    return known[size]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, kind)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8), offsets.astype(np.int64)


def portions(batches: Iterable[pa.RecordBatch], column: int, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a text column holds at most ``most`` bytes, or a single text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def _cuts(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray):
    """Ranges of about PIECE bytes that end at a text's end or behind a separator."""
    at, stop = int(offsets[0]), int(offsets[-1])
    while at < stop:
        end = min(at + PIECE, stop)
        if end < stop:
            edge = int(offsets[np.searchsorted(offsets, end, "right") - 1])
            if edge > at:
                end = edge
            else:
                limit = int(offsets[np.searchsorted(offsets, end, "right")])
                gaps = np.flatnonzero(codes[data[at:end]] == 0)
                while not len(gaps) and end < limit:
                    step = min(end + PIECE, limit)
                    gaps = np.flatnonzero(codes[data[end:step]] == 0) + (end - at)
                    gaps, end = gaps[:1], step
                end = at + int(gaps[-1]) + 1 if len(gaps) else limit
        yield at, end
        at = end


def spans(texts: pa.Array, codes: np.ndarray) -> Spans:
    """Find and hash the spans of every text of a column."""
    data, offsets = text_bytes(texts)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at, end in _cuts(data, offsets, codes):
        values = codes[data[at:end]]
        inside = values != 0
        edges = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[edges] = inside[edges]
        ends[:-1] &= ~inside[1:]
        last = edges[edges > 0] - 1
        ends[last] = inside[last]
        s, e = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        up, down = _powers(end - at)
        sums = np.zeros(end - at + 1, np.uint64)
        np.cumsum(values * up[: end - at], out=sums[1:])
        found.append((mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)), s + at, e + at))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    return Spans(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive values (as many as there are, n at least 1)."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        out = mix(out + hashes[i : i + len(out)] + np.uint64(n))
    return out
