"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from layercake.llm.spans import portions, text_bytes
from layercake.llm.trie_bpe import byte_of_char

#: White space before which a text is cut into parts, each a word with the space before it. Byte-pair
#: tokenizers that split texts at white space never join a word with the space behind it, so a
#: text's ids are those of its parts in turn.
_SPACE = np.isin(np.arange(256), list(b" \n\r\t"))
#: Other white space, by its bytes, which can join with what follows: no text is cut behind it.
_ODD_SPACE = [chr(x).encode() for x in (
    0x0B, 0x0C, *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_ODD_END = np.isin(np.arange(256), [x[-1] for x in _ODD_SPACE])
_PORTION, _KEPT = 16 << 20, 1_000_000  # bytes of text encoded at a time, and words known at most

#: How two common kinds of tokenizers split texts into words; NUL stands between parts and is a word of its own.
_WORDS = r"\0|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\0]+|\s+(?![^\s\0])|\s+"
_LOWER_WORDS = r"\0|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}\0]+"
#: Characters that all Unicode versions class alike; the second has only those that also have one
#: lower-case form wherever they stand and never combine with a neighbour.
_SETTLED = "\t\n\r -~\xa1-՗‐-‧‰-⁞₠-₰、-龥가-힣\U0001f300-\U0001f5ff"
_SETTLED_CASE = "\t\n\r -~\xa1-˿Ѐ-ҁ‐-‧‰-⁞一-龥가-힣\U0001f300-\U0001f5ff"
_BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_KINDS = [
    (None, _BYTES | {"use_regex": True}, _WORDS, _SETTLED),
    ({"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
     {"type": "Sequence", "pretokenizers": [
         {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
         _BYTES | {"use_regex": False}]}, _LOWER_WORDS, _SETTLED_CASE),
]


class Lists:
    """Lists of ids, one after another in ``ids``."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        self.ids, self.sizes, self.ends = ids, sizes, np.cumsum(sizes)

    def take(self, which: np.ndarray) -> Lists:
        found = Lists(self.ids[:0], self.sizes[which])
        found.ids = self.ids[np.repeat(self.ends[which] - found.ends, found.sizes) + np.arange(found.sizes.sum())]
        return found

    def merge(self, which: np.ndarray) -> Lists:
        """Join neighbours: each of ``which`` is the last of a new list."""
        return Lists(self.ids, np.diff(self.ends[which], prepend=0))

    def __add__(self, other: Lists) -> Lists:
        return Lists(np.concatenate([self.ids, other.ids]), np.concatenate([self.sizes, other.sizes]))


def _lists(found: Iterable[list[int]]) -> Lists:
    ids, sizes = array("I"), array("q")
    for own in found:
        ids.extend(own)
        sizes.append(len(own))
    return Lists(np.array(ids, "<u4"), np.array(sizes, np.int64))


def _parts(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct parts of all texts; which of them the texts consist of; and where each text begins and ends there."""
    data, offsets = text_bytes(texts)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    space = _SPACE[data]
    edge = np.r_[False, space[1:] & ~space[:-1], True] if len(data) else np.ones(1, bool)
    after = np.flatnonzero(edge[:-1])
    after = after[_ODD_END[data[after - 1]]]
    for size in (1, 2, 3):
        last = sum(data[after - i].astype(np.int64) << 8 * (i - 1) for i in range(1, size + 1))
        edge[after[np.isin(last, [int.from_bytes(x) for x in _ODD_SPACE if len(x) == size])]] = False
    edge[offsets] = True
    ends = np.flatnonzero(edge)
    parts = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
    return parts.dictionary.to_pylist(), parts.indices.to_numpy(), np.searchsorted(ends, offsets)


@lru_cache(2)
def texts_encoder(path: str) -> Callable[[pa.Array | Iterable[str | None]], Iterator[bytes]]:
    """A function from texts to the ids of each, packed as little-endian 32-bit integers (the byte order
    of all common machines); null is empty.

    ``path`` names a tokenizers JSON file of a model that splits texts at white space. Only the distinct
    parts of a portion of texts are encoded. If the tokenizer is of a common kind, they are split into
    words here and the library's model sees new words alone, which saves most of the cost of its splitter.
    """
    import regex
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use all cores already
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, chars = tokenizer.model, {byte: char for char, byte in byte_of_char().items()}
    kind = next((x[2:] for x in _KINDS if x[:2] == (spec["normalizer"], spec["pre_tokenizer"])
                 and spec["model"]["type"] == "BPE" and not spec["model"]["dropout"] and not spec["post_processor"]), None)
    words_of, settled = (regex.compile(kind[0]).findall, re.compile(f"[{kind[1]}\0]*").fullmatch) if kind else (None, lambda part: False)
    special = re.compile("|".join(re.escape(x["content"]) for x in spec["added_tokens"]) or "(?!)", re.IGNORECASE).search
    number: dict[str, int] = {}
    known = _lists([])

    def encode_parts(parts: list[str]) -> Lists:
        nonlocal known
        joined = "\0".join([*parts, ""])
        odd = [] if settled(joined) and not special(joined) and joined.count("\0") == len(parts) else [
            i for i, part in enumerate(parts) if not settled(part) or "\0" in part or special(part)]
        whole = _lists(x.ids for x in tokenizer.encode_batch_fast([parts[i] for i in odd], add_special_tokens=False)) if odd else _lists([])
        if len(odd) == len(parts):
            return whole
        if odd:
            plain = parts.copy()
            for i in odd:
                plain[i] = ""
            joined = "\0".join([*plain, ""])
        words = words_of(joined.lower() if kind[0] == _LOWER_WORDS else joined)
        if len(number) > _KEPT:
            number.clear()
        if not number:
            number["\0"], known = 0, _lists([[]])
        new = list(set(words).difference(number))
        number.update(zip(new, range(len(number), len(number) + len(new)), strict=True))
        seen = "\0".join(new).encode().decode("latin-1").translate(chars).split(chars[0]) if new else []
        known += _lists([x.id for x in model.tokenize(word)] for word in seen)
        which = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        found = known.take(which).merge(np.flatnonzero(which == 0))
        if odd:
            order = np.arange(len(parts))
            order[odd] = len(parts) + np.arange(len(odd))
            found = (found + whole).take(order)
        return found

    def encode(texts: pa.Array | Iterable[str | None]) -> Iterator[bytes]:
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        for batch in portions([pa.RecordBatch.from_arrays([column], ["text"])], 0, _PORTION):
            parts, which, first = _parts(batch.column(0))
            found = encode_parts(parts).take(which)
            ends = np.r_[0, found.ends][first].tolist()
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                yield found.ids[a:b].tobytes()

    return encode


def encoder(path: str) -> Callable[[str | None], bytes]:
    """Like :func:`texts_encoder`, for one text at a time."""
    return lambda text: next(texts_encoder(path)([text]))
