"""Find and remove passages of benchmark items in training documents.

The items' words form one generalised suffix automaton. A document's words are streamed through
it; at each word the automaton knows the longest run of words up to there that some item holds.
Words the items lack, and pairs of words that no item has in a row, end every match, so whole
batches are first reduced to the stretches in which a match of sufficient length is possible.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm.spans import ALNUM, Spans, portions, spans


class Automaton:
    """Generalised suffix automaton of items (sequences of word numbers).

    A window is ``n`` consecutive words of an item, or all words of a shorter item.
    """

    def __init__(self, items: Iterable[tuple[str | None, list[int]]], n: int):
        self.n, self.next, self.link, self.length = n, [{}], [-1], [0]
        self.items: dict[int, set[str | None]] = {}  # by the state of a window of n words
        self.short: dict[int, list[tuple[int, str | None]]] = {}  # whole short items by their state
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for name, words in items:
            state, length = 0, 0
            for word in words:
                state, length = self.step(state, length, word)
                if length >= n:
                    self.items.setdefault(self._window(state), set()).add(name)
            if len(words) < n:
                self.short.setdefault(state, []).append((len(words), name))
        self.least = min((min(len(words), n) for _, words in items), default=n)

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the text that ended in state ``last`` and goes on with ``word``."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Part the texts of state ``known`` that are short enough to follow ``last`` from the longer ones."""
        copy = self._add(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """State and length of the longest match after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        following = self.next[state].get(word)
        return (0, 0) if following is None else (following, length + 1)

    def _window(self, state: int) -> int:
        """The state of the last n words of a match that ends in ``state``."""
        while self.length[self.link[state]] >= self.n:
            state = self.link[state]
        return state

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, set[str | None]]]:
        """For each word at which a window ends: (its index, words matched up to it, the windows' items)."""
        state, length = 0, 0
        for i, word in enumerate(words):
            state, length = self.step(state, length, word)
            longest, names = (length, self.items[self._window(state)]) if length >= self.n else (0, set())
            if self.short:
                at = state
                while at > 0:
                    ended = [(size, name) for size, name in self.short.get(at, ()) if size <= length]
                    if ended:
                        longest, names = max(longest, *(size for size, _ in ended)), names | {name for _, name in ended}
                    at = self.link[at]
            if longest:
                yield i, longest, names


class Matcher(NamedTuple):
    """What a task needs: the automaton, the sorted hashes of its words, and the pairs of words in a row."""

    automaton: Automaton
    words: np.ndarray
    pairs: np.ndarray

    def hits(self, found: Spans) -> tuple[np.ndarray, dict[int, set[str | None]]]:
        """Which words lie in an item's window, and the items found in each text."""
        hit, items = np.zeros(len(found.hashes) + 1, np.int32), {}
        if not len(self.words) or not len(found.hashes):
            return hit[:-1] > 0, items
        number = np.searchsorted(self.words, found.hashes)
        number[number == len(self.words)] = 0
        known = self.words[number] == found.hashes
        joined = np.zeros(len(known) + 1, bool)  # whether a word can follow the one before it in a match
        both = np.flatnonzero(known[1:] & known[:-1]) + 1
        joined[both] = np.isin(number[both - 1] * len(self.words) + number[both], self.pairs)
        joined[found.first] = False
        begins = np.flatnonzero(known & ~joined[:-1])
        ends = np.flatnonzero(known & ~joined[1:]) + 1
        enough = ends - begins >= self.automaton.least
        for a, b in zip(begins[enough], ends[enough], strict=True):
            text = int(np.searchsorted(found.first, a, "right")) - 1
            for i, length, names in self.automaton.matches(number[a:b].tolist()):
                hit[a + i - length + 1] += 1
                hit[a + i + 1] -= 1
                items.setdefault(text, set()).update(names)
        return np.cumsum(hit[:-1]) > 0, items


def matcher(benchmark: DataFrame, id_col: str, text_col: str, n: int, max_items: int) -> Matcher:
    """Build the automaton of a benchmark on the driver; more than ``max_items`` items are refused."""
    rows = benchmark.select(F.col(id_col).cast("string").alias("name"), F.col(text_col).cast("string").alias("text")).limit(max_items + 1).toArrow()
    if rows.num_rows > max_items:
        raise ValueError(f"the benchmark has over {max_items} items: split it and remove each part in turn, or raise max_items")
    found = spans(rows["text"], ALNUM)
    words, numbers = np.unique(found.hashes, return_inverse=True)
    own = [numbers[a:b] for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
    pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *(x[:-1] * len(words) + x[1:] for x in own)]))
    return Matcher(Automaton(zip(rows["name"].to_pylist(), (x.tolist() for x in own), strict=True), n), words, pairs)


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", n: int = 10, max_items: int = 1_000_000) -> DataFrame:
    """Count the words of each document that lie in a passage of a benchmark item.

    A-Z count as a-z; words are ASCII letters and digits and all other characters beyond ASCII.
    A passage is ``n`` consecutive words of an item, or a whole shorter one. Returns one row per
    row of ``docs``: id_col, n_words, n_hit, n_items, items_sha256 (of the sorted, comma-joined
    item ids), contaminated and ``items`` (those ids). Null and empty texts have no words; items
    without words match nothing, and one without an id counts words but isn't listed. Repeated
    rows come back as often as they go in. Other columns are ignored, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(matcher(benchmark, item_col, item_text_col, n, max_items))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    names = ["id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            found = spans(batch.column(1), ALNUM)
            hit, items = shared.value.hits(found)
            sums = np.r_[0, np.cumsum(hit)]
            n_hit = sums[found.first[1:]] - sums[found.first[:-1]]
            listed = [sorted(x for x in items.get(i, ()) if x is not None) for i in range(len(n_hit))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(found.first)), pa.array(n_hit), pa.array([len(x) for x in listed], pa.int64()),
                 pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in listed], pa.string()), pa.array(n_hit > 0),
                 pa.array(listed, pa.list_(pa.string()))], names)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, items array<string>"
                           ).withColumnRenamed("id", id_col)


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  n: int = 10, max_share: float = 0.5, max_items: int = 1_000_000) -> DataFrame:
    """Cut benchmark passages out of the documents; drop documents that are mostly such passages.

    Passages are those of ``contamination``. A document of whose words more than ``max_share``
    lie in passages is dropped; from others each passage is cut, from its first to its last
    word. All columns are kept, and clean rows, nulls included, come back unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(matcher(benchmark, item_col, item_text_col, n, max_items))
    at = docs.columns.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, at):
            found = spans(batch.column(at), ALNUM)
            hit, items = shared.value.hits(found)
            texts, keep = (batch.column(at).to_pylist() if items else None), np.ones(batch.num_rows, bool)
            for i in items:
                a, b = found.first[i], found.first[i + 1]
                own = np.r_[False, hit[a:b], False]
                keep[i] = own.sum() <= max_share * (b - a)
                left, parts = int(found.offsets[i]), []
                for x, y in zip(np.flatnonzero(own[1:] & ~own[:-1]) + a, np.flatnonzero(own[:-1] & ~own[1:]) + a - 1, strict=True):
                    parts.append(found.data[left : found.starts[x]].tobytes())
                    left = int(found.ends[y])
                texts[i] = b"".join([*parts, found.data[left : found.offsets[i + 1]].tobytes()]).decode()
            if items:
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.column(at).type)).filter(pa.array(keep))
            yield batch

    return docs.mapInArrow(cut, docs.schema)
