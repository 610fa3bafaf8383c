"""Near-copy groups and links against a comparison of all pairs. All texts are made up for these tests."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa

from layercake.llm import ngram_join
from layercake.llm.ngram_join import near_copy_groups


def brute(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set())
    group, links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((rows[i][0], len(sets[i]), low[group[i]], links[i]) for i in range(len(rows)))


def made_rows():
    rnd = random.Random(3)
    word = lambda: rnd.choice("abcdefghijklmnop") + rnd.choice("aeiouäé") + rnd.choice("xyz")
    rows = []
    for _ in range(30):
        base = [word() for _ in range(rnd.choice([3, 5, 8, 60, 200]))]
        for _ in range(rnd.choice([1, 2, 12])):
            copy = [word() if rnd.random() < rnd.choice([0, 0.01, 0.03]) else w for w in base]
            rows.append((len(rows) * 7 % 1009, rnd.choice([" ", "\n", "  \t"]).join(copy)))
    rows += [(5000, None), (5001, ""), (5002, " \n "), (5003, "One two"), (5004, "one  TWO"), (5005, "one two"), (5003, "One two")]
    return rows


def test_groups_equal_all_pairs(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(a, b, 1, "x") for a, b in rows], "doc_id long, text string, key int, label string")
    got = sorted(tuple(r) for r in near_copy_groups(docs.repartition(3)).collect())
    assert got == brute(rows)
    assert len({c for _, n, c, _ in got if n > 50}) < sum(n > 50 for _, n, _, _ in got)


def test_links_within_groups_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 3)
    rows = made_rows()
    got = sorted(tuple(r) for r in near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == brute(rows)
    assert max(links for *_, links in got) > 3


def test_overlaps_of_rare_and_common_ngrams(monkeypatch):
    monkeypatch.setattr(ngram_join, "WIDTH", 4)
    monkeypatch.setattr(ngram_join, "FLUSH", 50)
    monkeypatch.setattr(ngram_join, "GATHERED", 50)
    rnd = random.Random(5)
    sides = [[np.array(sorted({*rnd.sample(range(9), 5), *rnd.sample(range(10, 4000), 60)})) for _ in range(size)] for size in (90, 70)]
    assert ngram_join._overlaps(*sides).tolist() == [[len({*a} & {*b}) for b in sides[1]] for a in sides[0]]


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_lists_within_one_group_are_not_read_again(spark, monkeypatch):
    kept, read = ngram_join.stored, []

    def noted(df, *label):
        found = kept(df, *label)
        if "hub" in found.columns and "x" in found.columns:
            read.append(found.select("x.key").distinct().count())
        return found

    monkeypatch.setattr(ngram_join, "stored", noted)
    run = lambda name: " ".join(f"{name}{i}" for i in range(60))
    pairs = [f"{run(f'p{pair}x')} {last}" for pair in range(20) for last in "ab"]  # linked in the first turn
    halves = [f"{run('q')} {run('r')}", f"{run('r')} {run('s')}", f"{run('s')} {run('q')}"]  # never linked
    docs = spark.createDataFrame([(text,) for text in pairs + halves], "text string")
    sets = ngram_join.prefix_sets(docs, "text", 5, Fraction("0.75")).cache()
    assert ngram_join.linked_sets(sets, Fraction("0.75")).select("label").distinct().count() == 23
    assert read[0] > 40 and len(read) > 1 and max(read[1:]) <= 3


def test_small_numbers_are_packed_to_compress_well():
    numbers = np.random.default_rng(1).integers(0, 200, 10_000).astype(np.int32)
    packed = ngram_join._planes(numbers)
    assert ngram_join._numbers([packed, packed]).tolist() == [*numbers.tolist()] * 2
    assert len(pa.compress(packed, "lz4", asbytes=True)) < 1.1 * len(numbers)
