"""Similarity join of texts on word n-grams: exact Jaccard links, reported as groups and counts.

How it works:

1. Every text becomes the set of hashes of its n consecutive words. Equal sets share a key,
   so exact copies are one set from here on.
2. Each n-gram's set count is found in one shuffle of packed hashes. An n-gram of a single set
   can link nothing and is dropped; the others go back to their sets, rarest first.
3. Prefix filter: two sets of the wanted similarity share one of their first
   ``n - ceil(t * n) + 1`` n-grams in that order. Since n-grams of a single set come first,
   most texts have no prefix left and are done.
4. Sets are joined on prefix n-grams. Length, position and suffix filters discard pairs whose
   overlap can't suffice; each pair left is verified once on the full sets.

A group of many near copies would form all its pairs in step 4. To find the groups, pairs within
one already known to be connected need no check: first every set is compared with a member of the
largest group in its prefix lists, in turns for as long as that links one set in a hundred, and
then all pairs still in different groups are compared.

No link leaves its group, so the links of each text are counted afterwards, by comparing every two
sets of a group once. Blocks of sets are compared as matrices and only sums are kept, so the pairs
of a large group are never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.components import components
from layercake.llm.storage import stored
from layercake.llm.spans import SPACED, mix, portions, spans, windows
from layercake.session import materialize

GATHERED = 500_000  # n-grams gathered in a task before they are dealt out, which needs several copies of them
FLUSH = 2_000_000  # shared n-grams of two blocks that are counted in one step
BLOCK = 2048  # sets of a large group that are compared with as many others in one step
WIDTH = 2048  # n-grams per matrix in such a step
WORDS = 8  # 64-bit words of parity bits that bound the difference of two sets
_PACKED = "bucket int, grams binary, keys binary, sizes binary, counts binary"


def _sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of all texts in one array, the size of each set, and its key."""
    words = spans(texts, SPACED)
    grams, out = windows(words.hashes, n), []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        own = np.sort(grams[a : b - n + 1]) if b - a >= n else windows(words.hashes[a:b], b - a)[:1] if b > a else grams[:0]
        out.append(own[np.r_[True, own[1:] != own[:-1]]] if len(own) > 1 else own)
    sizes = np.array([len(x) for x in out], np.int64)
    flat = np.concatenate([*out, grams[:0]])
    sums = np.r_[np.uint64(0), np.cumsum(mix(flat + np.uint64(1)))]
    ends = np.cumsum(sizes)
    return flat, sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def set_keys(docs: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    """Per row: its id, the number of distinct n-grams and the key that equal sets share."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1):
            _, sizes, keys = _sets(batch.column(1), n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(keys)], ["id", "n", "key"])

    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return ids.mapInArrow(keyed, f"id {ids.schema['id'].dataType.simpleString()}, n long, key long")


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers, all lowest bytes first: small ones then compress to little more than that byte."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: pd.Series) -> np.ndarray:
    """The numbers of several results of ``_planes``, one after another."""
    return np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(x, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel() for x in planes)])


def _pack(grams: np.ndarray, keys: np.ndarray, sizes: np.ndarray, bucket: np.ndarray, more: np.ndarray | None = None) -> pd.DataFrame:
    """Deal n-grams out to buckets: one row per bucket, in which each set's n-grams follow each other."""
    order = np.argsort(bucket.astype(np.uint16), kind="stable")
    grams, keys, sizes, bucket = grams[order], keys[order], sizes[order], bucket[order]
    cuts = np.r_[0, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(bucket)] if len(bucket) else [0]
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        heads = np.r_[a, np.flatnonzero(keys[a + 1 : b] != keys[a : b - 1]) + a + 1]
        rows.append((int(bucket[a]), grams[a:b].tobytes(), keys[heads].tobytes(), _planes(sizes[heads]), _planes(np.diff(np.r_[heads, b])))
                    + ((_planes(more[order][a:b]),) if more is not None else ()))
    return pd.DataFrame(rows, columns=["bucket", "grams", "keys", "sizes", "counts"] + ["uses"] * (more is not None))


def _unpack(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams, set keys and set sizes of packed rows, one entry per n-gram."""
    counts = _numbers(part["counts"])
    return (np.frombuffer(b"".join(part["grams"]), np.uint64), np.repeat(np.frombuffer(b"".join(part["keys"]), np.int64), counts),
            np.repeat(_numbers(part["sizes"]), counts))


def prefix_sets(docs: DataFrame, text_col: str, n: int, share: Fraction) -> DataFrame:
    """The distinct sets that can have a partner: key, n, grams that others hold too (rarest first), prefix."""
    buckets = min(60_000, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            grams, keys, sizes = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            return pa.RecordBatch.from_pandas(_pack(grams, keys, sizes, grams % np.uint64(buckets)), schema=_schema())

        for batch in portions(batches, 0):
            grams, sizes, keys = _sets(batch.column(0), n)
            new = np.array([s > 0 and k not in seen and not seen.add(k) for k, s in zip(keys.tolist(), sizes.tolist(), strict=True)], bool)
            held.append((grams[np.repeat(new, sizes)], np.repeat(keys[new], sizes[new]), np.repeat(sizes[new], sizes[new])))
            if sum(len(x[0]) for x in held) >= GATHERED:
                yield flush()
        if held:
            yield flush()

    def shared(part: pd.DataFrame) -> pd.DataFrame:
        grams, keys, sizes = _unpack(part)
        order = np.argsort(grams)
        same = np.flatnonzero(grams[order][1:] == grams[order][:-1])
        order = order[np.union1d(same, same + 1)]
        order = order[np.lexsort((keys[order], grams[order]))]
        grams, keys, sizes = grams[order], keys[order], sizes[order]
        once = np.r_[True, (grams[1:] != grams[:-1]) | (keys[1:] != keys[:-1])][: len(grams)]
        grams, keys, sizes = grams[once], keys[once], sizes[once]
        _, where, uses = np.unique(grams, return_inverse=True, return_counts=True)
        uses = uses[where] if len(grams) else where
        order = np.argsort(keys, kind="stable")
        order = order[uses[order] > 1]
        return _pack(grams[order], keys[order], sizes[order], keys[order].view(np.uint64) % np.uint64(buckets), uses[order])

    def ordered(part: pd.DataFrame) -> pd.DataFrame:
        grams, keys, sizes = _unpack(part)
        uses = _numbers(part["uses"])
        order = np.lexsort((grams, uses, keys))
        grams, keys, sizes = grams[order], keys[order], sizes[order]
        cuts, rows = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)], []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            size = int(sizes[a])
            prefix = size - math.ceil(share * size) + 1 - (size - (b - a))
            if prefix > 0:
                parity = np.zeros(WORDS, np.uint64)
                np.bitwise_xor.at(parity, (grams[a:b] >> np.uint64(58)).astype(np.int64) % WORDS, np.uint64(1) << (grams[a:b] >> np.uint64(40)) % np.uint64(64))
                rows.append((int(keys[a]), size, grams[a:b].view(np.int64), int(prefix), parity.view(np.int64)))
        return pd.DataFrame(rows, columns=["key", "n", "grams", "prefix", "parity"])

    packed = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(dealt, _PACKED)
    return (packed.groupBy("bucket").applyInPandas(shared, _PACKED + ", uses binary")
            .groupBy("bucket").applyInPandas(ordered, "key long, n long, grams array<long>, prefix int, parity array<long>"))


def _schema() -> pa.Schema:
    return pa.schema([("bucket", pa.int32())] + [(c, pa.binary()) for c in ("grams", "keys", "sizes", "counts")])


def _suffices(overlap: F.Column, a: str, b: str, share: Fraction) -> F.Column:
    """Whether an overlap of two sets of sizes a and b reaches the similarity."""
    return overlap * (share.numerator + share.denominator) >= (F.col(a) + F.col(b)) * share.numerator


def _verified(pairs: DataFrame, sets: DataFrame, share: Fraction) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    ends = stored(pairs).select("a", "b", F.explode(F.array("a", "b")).alias("key"))  # once stored, few are known to be few, and no set is moved
    return (ends.join(sets.select("key", "n", "grams"), "key").groupBy("a", "b").agg(F.collect_list(F.struct("n", "grams")).alias("x"))
            .select("a", "b", F.col("x")[0].alias("x"), F.col("x")[1].alias("y"))
            .where(_suffices(F.size(F.array_intersect("x.grams", "y.grams")), "x.n", "y.n", share)).select("a", "b"))


def _could_link(x: str, y: str, share: Fraction) -> F.Column:
    """Length, position and suffix filter for entries x and y of one prefix list.

    ``rest`` counts the grams from this one on, which bounds the overlap if it is the first
    common gram. ``parity`` has a bit for each of 512 hash classes, set if the class holds an
    odd number of grams: sets differ by at least as many grams as bits, and by all ``alone``,
    the grams that no other set has.
    """
    c = lambda side, name: F.col(f"{side}.{name}")
    differ = F.aggregate(F.zip_with(c(x, "parity"), c(y, "parity"), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda s, v: s + v)
    return ((c(x, "n") * share.denominator >= c(y, "n") * share.numerator)
            & (c(y, "n") * share.denominator >= c(x, "n") * share.numerator)
            & _suffices(F.least(c(x, "rest"), c(y, "rest")), f"{x}.n", f"{y}.n", share)
            & ((differ + c(x, "alone") + c(y, "alone")) * (share.denominator + share.numerator)
               <= (c(x, "n") + c(y, "n")) * (share.denominator - share.numerator)))


def linked_sets(sets: DataFrame, share: Fraction) -> DataFrame:
    """Group the sets of ``prefix_sets`` by their links: key and the group's label."""
    held = F.size("grams")
    entries = stored(sets.select(
        "key", "n", "parity", held.alias("held"), F.posexplode(F.slice("grams", F.lit(1), F.col("prefix"))).alias("at", "gram"))
        .select("gram", F.struct("key", "n", "parity", (F.col("held") - F.col("at")).alias("rest"), (F.col("n") - F.col("held")).alias("alone")).alias("x")))
    marked = entries.withColumn("label", F.col("x.key"))
    labels, found, turn = sets.select("key", F.col("key").alias("label")), 0, 0
    settled = sets.count() / 100

    def merged(links: DataFrame) -> DataFrame:
        """The new label of each group that has a link to another."""
        ends = links.join(labels.toDF("a", "la"), "a").join(labels.toDF("b", "lb"), "b").select(F.col("la").alias("a"), F.col("lb").alias("b"))
        return components(ends).toDF("label", "lower")

    def relabelled(rows: DataFrame, lower: DataFrame) -> DataFrame:
        return rows.join(lower, "label", "left").withColumn("label", F.coalesce("lower", "label")).select(rows.columns)

    while True:
        hubs = 8 if turn else 1
        lists = stored(
            marked.groupBy("gram", "label").agg(F.count("*").alias("c"), F.min_by("x", F.xxhash64("x.key", F.lit(turn), F.col("gram") % hubs)).alias("x"))
            .groupBy("gram").agg(F.sum("c").alias("all"), F.sum(F.col("c") * F.col("c")).alias("within"), F.count("*").alias("groups"),
                                 F.max_by(F.struct("label", "x"), F.struct("c", "label")).alias("hub"))
            .where("groups > 1"))
        pending = lists.agg(F.sum((F.col("all") * F.col("all") - F.col("within")) / 2)).first()[0] or 0
        if not pending:
            return labels
        entries = stored(marked.join(lists.select("gram", "hub"), "gram"))  # lists within one group stay so and can link nothing
        others = entries.where(F.col("label") != F.col("hub.label"))
        if turn and found < settled:
            break
        near = (others.select("x", F.col("hub.x").alias("y")).where(_could_link("x", "y", share))
                .groupBy(F.col("x.key").alias("a"), F.col("y.key").alias("b")).agg(F.count("*").alias("c"))
                .withColumn("place", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("c"), "b"))).where(F.col("place") <= hubs))
        links = stored(_verified(near.select("a", "b"), sets, share))
        found, turn = links.count(), turn + 1
        lower = merged(links)
        labels, marked = stored(relabelled(labels, lower)), stored(relabelled(entries.drop("hub"), lower))
    pairs = (others.select("gram", "x", "label").join(entries.select("gram", F.col("x").alias("y"), F.col("label").alias("other")), "gram")
             .where((F.col("label") != F.col("other")) & _could_link("x", "y", share))
             .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct())
    return stored(relabelled(labels, merged(_verified(pairs, sets, share))))


def _overlaps(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """The number of n-grams that each set of ``x`` shares with each set of ``y``."""
    grams = [np.concatenate(side) for side in (x, y)]
    both = np.intersect1d(*grams)
    total = np.zeros((len(x), len(y)), np.int64)
    if not len(both):
        return total
    rows, places = [], []
    for side, own in zip((x, y), grams, strict=True):
        at = np.minimum(np.searchsorted(both, own), len(both) - 1)
        shared = both[at] == own
        order = np.argsort(at[shared], kind="stable")
        rows.append(np.repeat(np.arange(len(side)), [len(g) for g in side])[shared][order])
        places.append(at[shared][order])
    uses = [np.bincount(p, minlength=len(both)) for p in places]
    common = uses[0] * uses[1] * 64 >= total.size  # a matrix is faster for these, a list of pairs for the others
    number = np.cumsum(common) - 1
    kept = [common[p] for p in places]
    for first in range(0, int(common.sum()), WIDTH):
        held = []
        for side, r, p, k in zip((x, y), rows, places, kept, strict=True):
            a, b = np.searchsorted(number[p[k]], [first, first + WIDTH])
            held.append(np.zeros((len(side), WIDTH), np.float32))
            held[-1][r[k][a:b], number[p[k]][a:b] - first] = 1
        total += (held[0] @ held[1].T).astype(np.int64)
    left, where = rows[0][~kept[0]], places[0][~kept[0]]
    starts, many = np.cumsum(uses[1]) - uses[1], uses[1][where]
    ends = np.cumsum(many)
    cuts = np.r_[0, np.searchsorted(ends, np.arange(FLUSH, ends[-1], FLUSH)), len(left)] if len(left) else [0]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        inner = np.arange(many[a:b].sum()) - np.repeat(ends[a:b] - many[a:b] - (ends[a] - many[a] if b > a else 0), many[a:b])
        right = rows[1][np.repeat(starts[where[a:b]], many[a:b]) + inner]
        total += np.bincount(np.repeat(left[a:b], many[a:b]) * len(y) + right, minlength=total.size).reshape(total.shape)
    return total


def linked_copies(sets: DataFrame, labels: DataFrame, copies: DataFrame, share: Fraction) -> DataFrame:
    """Count the texts that each set is linked to: key and ``linked``, for the sets that have links.

    ``labels`` are those of ``linked_sets``; ``copies`` holds the number of texts of each key.
    """
    buckets = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def counted(part: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, low, high), own in part.groupby(["label", "low", "high"], sort=False):
            x, y = (own[own["block"] == block] for block in (low, high))
            if len(x) and len(y):
                sizes = x["n"].to_numpy()[:, None] + y["n"].to_numpy()
                linked = _overlaps(list(x["grams"]), list(y["grams"])) * (share.numerator + share.denominator) >= sizes * share.numerator
                if low == high:
                    np.fill_diagonal(linked, False)
                else:
                    out.append((y["key"].to_numpy(), x["copies"].to_numpy() @ linked))
                out.append((x["key"].to_numpy(), linked @ y["copies"].to_numpy()))
        keys, sums = (np.concatenate([np.zeros(0, np.int64), *c]) for c in (zip(*out, strict=True) if out else ((), ())))
        return pd.DataFrame({"key": keys, "linked": sums})

    groups = labels.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("members")).where("members > 1")
    members = (labels.join(groups, "label").join(copies.select("key", "copies"), "key").join(sets.select("key", "n", "grams"), "key")
               .withColumn("block", F.pmod(F.xxhash64("key"), "blocks")))
    steps = (members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .withColumn("step", F.when(F.col("blocks") == 1, F.pmod("label", F.lit(buckets))).otherwise(F.xxhash64("label", "low", "high"))))
    return (steps.select("step", "label", "low", "high", "block", "key", "n", "copies", "grams").groupBy("step")
            .applyInPandas(counted, "key long, linked long").groupBy("key").agg(F.sum("linked").alias("linked")))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, similarity: str = "0.75",
                     with_links: bool = True) -> DataFrame:
    """Group texts connected by a Jaccard similarity of word n-grams of at least ``similarity``.

    A-Z count as a-z; words are parted by ASCII white space; a text of fewer than n words is
    one n-gram. Returns one row per input row: id_col, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id it is connected to, itself included) and, if ``with_links``,
    ``links`` (number of other rows whose text is that similar to its own). A null, empty or
    blank text has size 0, its own id and no links. Repeated rows and ids come back as often as
    they go in; a row without an id takes part, and its group's smallest id ignores it. Other
    columns of ``docs`` are not read, whatever their names.
    """
    share = Fraction(similarity)
    rows = materialize(set_keys(docs, id_col, text_col, n))
    sets = stored(prefix_sets(docs, text_col, n, share))
    labels = linked_sets(sets, share)
    copies = stored(rows.where("n > 0").groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("first")))
    grouped = copies.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    found = grouped.join(grouped.groupBy("label").agg(F.min("first").alias("low")), "label")
    if with_links:
        found = found.join(stored(linked_copies(sets, labels, copies, share)), "key", "left")
    links = [F.coalesce(F.col("copies") - 1 + F.coalesce("linked", F.lit(0)), F.lit(0)).alias("links")] * with_links
    return rows.join(found.drop("label", "first"), "key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("low")).otherwise(F.col("id")).alias("component_id"), *links)
