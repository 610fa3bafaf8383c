"""Score texts for toxicity with two Kneser-Ney models, one of toxic and one of ordinary texts.

The models predict each byte of a word from the bytes before it, so unseen endings of a known
stem still count. Long contexts have counts of their own in each class; short ones share their
continuation counts, which gives rare expressions the same probability in both classes and so
no weight. A passage's score is the difference of its two log-likelihoods per word; a text is as
toxic as its most toxic passage, so length doesn't dilute an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm.spans import ALNUM, Spans, portions, spans

ORDER = 6  # bytes per n-gram, the predicted one included; they fit a 64-bit number
SHARED = 2  # n-grams up to this order have one count for both classes
DISCOUNT = 0.75
PASSAGE = 16  # words
_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32


def _word_grams(found: Spans, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of the words at ``heads``, ends included, and the place in ``heads`` of each."""
    sizes = found.ends[heads] - found.starts[heads]
    wide = sizes + ORDER  # ORDER - 1 blanks before the word and one behind it
    first = np.cumsum(wide) - wide
    text = np.zeros(wide.sum() if len(wide) else 0, np.int64)
    word = np.repeat(np.arange(len(heads)), sizes)
    inner = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    text[first[word] + ORDER - 1 + inner] = _LOWER[found.data[found.starts[heads][word] + inner]]
    grams = np.zeros(len(text), np.int64)
    for back in range(ORDER):
        grams[ORDER - 1 :] |= text[ORDER - 1 - back : len(text) - back] << (8 * back)
    owner = np.repeat(np.arange(len(heads)), wide)
    predicted = np.arange(len(text)) - first[owner] >= ORDER - 1
    return grams[predicted], owner[predicted]


class Level(NamedTuple):
    """Log ratios, toxic over ordinary, of one order: of seen n-grams, and of backing off from seen contexts."""

    grams: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the wanted keys, 0 where missing, and which were found."""
    if not len(keys):
        return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return np.where(found, values[at], 0), found


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Levels from the longest order down, for n-grams with counts of shape (2, n): toxic, ordinary."""
    tables, now, uses = [], grams, counts.astype(float)
    for order in range(ORDER, 0, -1):
        tables.append((order, now, uses))
        shorter, where = np.unique(now & ((1 << 8 * (order - 1)) - 1), return_inverse=True)
        own = np.stack([np.bincount(where, u > 0, len(shorter)) for u in uses])  # distinct bytes before it
        if order - 1 <= SHARED:
            own[:] = np.bincount(where, minlength=len(shorter))
        now, uses = shorter, own
    levels, below, chance = [], np.zeros(1, np.int64), np.full((2, 1), 1 / 256)
    for order, now, uses in reversed(tables):
        contexts, where = np.unique(now >> 8, return_inverse=True)
        total = np.stack([np.bincount(where, u, len(contexts)) for u in uses])
        kinds = np.stack([np.bincount(where, u > 0, len(contexts)) for u in uses])
        backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
        lower = chance[:, np.searchsorted(below, now & ((1 << 8 * (order - 1)) - 1))]
        chance = np.maximum(uses - DISCOUNT, 0) / np.maximum(total[:, where], 1) + backoff[:, where] * lower
        below = now
        if order > SHARED:
            levels.append(Level(now, np.log(chance[0] / chance[1]), contexts, np.log(backoff[0] / backoff[1])))
    return levels[::-1]


class ToxicityModel(NamedTuple):
    """Fitted levels, and the weights that turn passage scores into a probability."""

    levels: list[Level]
    weights: np.ndarray

    def word_scores(self, found: Spans) -> np.ndarray:
        """Toxic minus ordinary log-likelihood of every word."""
        _, heads, where = np.unique(found.hashes, return_index=True, return_inverse=True)
        grams, owner = _word_grams(found, heads)
        total, left = np.zeros(len(grams)), np.arange(len(grams))
        for order, level in zip(range(ORDER, SHARED, -1), self.levels, strict=True):
            own = grams[left] & ((1 << 8 * order) - 1)
            ratio, seen = _look_up(level.grams, level.ratios, own)
            total[left] += ratio
            left, own = left[~seen], own[~seen]
            total[left] += _look_up(level.contexts, level.backoffs, own >> 8)[0]
        return np.bincount(owner, total, len(heads))[where]

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: score per word of its most toxic passage, of the whole text, and a constant."""
        found = spans(texts, ALNUM)
        sums = np.r_[0, np.cumsum(self.word_scores(found))]
        a, b = found.first[:-1], found.first[1:]
        own = np.repeat(b, b - a)  # each word begins a passage
        begin = np.arange(a[0] if len(a) else 0, len(own) + (a[0] if len(a) else 0))
        end = np.minimum(begin + PASSAGE, own)
        passages = np.r_[(sums[end] - sums[begin]) / PASSAGE, -np.inf]
        out = np.zeros((len(a), 3))
        some = b > a
        out[some, 0] = np.maximum.reduceat(passages, a[some])
        out[some, 1] = (sums[b[some]] - sums[a[some]]) / (b - a)[some]
        out[:, 2] = 1
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability per text that it is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -500, 500)))


def _fit_weights(features: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression on rows that stand for ``counts`` texts each, by Newton's method.

    A little shrinkage makes it always converge.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (p - toxic)) + 1e-2 * weights
        weights -= np.linalg.solve((features * (counts * p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(len(weights)), slope)
    return weights


def with_labels(docs: DataFrame, labels: DataFrame, key: str, max_broadcast: int = 5_000_000) -> DataFrame:
    """Join documents with their labels; up to ``max_broadcast`` labels are sent to the texts, which then stay where they are."""
    return docs.join(F.broadcast(labels) if labels.count() <= max_broadcast else labels, key)


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_grams: int = 20_000_000) -> ToxicityModel:
    """Learn from all labelled texts: n-gram counts from four fifths, the final weights from the rest.

    Texts are parted by their content, so copies fall on one side. Rows without a label of 0 or 1
    are ignored; null texts count as empty. The model holds one number per distinct n-gram of six
    bytes within a word, which is checked against ``max_grams`` before it is fetched.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.col(label_col).cast("long").alias("toxic"))
    held = F.pmod(F.xxhash64("text"), F.lit(5)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 0):
            found = spans(batch.column(0), ALNUM)
            toxic = np.repeat(batch.column(1).to_numpy(), np.diff(found.first)) == 1
            _, heads, where = np.unique(found.hashes, return_index=True, return_inverse=True)
            grams, owner = _word_grams(found, heads)
            keys, place = np.unique(grams, return_inverse=True)
            sums = [np.bincount(place, np.bincount(where, own, len(heads))[owner], len(keys)).astype(np.int64) for own in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, sums)], ["gram", "toxic", "ordinary"])

    counts = rows.where(~held).mapInArrow(count, "gram long, toxic long, ordinary long").groupBy("gram").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    table = counts.limit(max_grams + 1).toArrow().sort_by("gram")
    if table.num_rows > max_grams:
        raise ValueError(f"over {max_grams} distinct n-grams: raise max_grams if driver and workers can hold them")
    levels = kneser_ney(table["gram"].to_numpy(), np.stack([table["toxic"].to_numpy(), table["ordinary"].to_numpy()]))
    raw = ToxicityModel(levels, np.zeros(3))
    shared = labelled.sparkSession.sparkContext.broadcast(raw)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 0):
            x = shared.value.features(batch.column(0))
            yield pa.RecordBatch.from_arrays([*(pa.array(x[:, i]) for i in range(3)), batch.column(1)], ["a", "b", "c", "toxic"])

    seen = rows.where(held).mapInArrow(measure, "a double, b double, c double, toxic long").groupBy(
        F.round("a", 2).alias("a"), F.round("b", 2).alias("b"), "c", "toxic").agg(F.count("*").alias("n")).toPandas()
    return raw._replace(weights=_fit_weights(
        seen[["a", "b", "c"]].to_numpy(float).reshape(-1, 3), seen["toxic"].to_numpy(float), seen["n"].to_numpy(float)))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add ``score_col``, the probability from 0 to 1 that a text is toxic, to every row.

    Null and empty texts get the score of a text that says nothing either way. All other columns
    are kept; one named ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(score_col)
    at = kept.columns.index(text_col)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, at):
            yield batch.append_column(score_col, pa.array(shared.value.scores(batch.column(at))))

    return kept.mapInArrow(scored, _with(kept, score_col))


def _with(df: DataFrame, name: str):
    """The schema of ``df`` and one more double column."""
    return df.limit(0).withColumn(name, F.lit(0.0)).schema
