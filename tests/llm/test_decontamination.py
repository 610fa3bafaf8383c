"""Benchmark passages against a search for every window. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

from layercake.llm.decontamination import contamination, decontaminate


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(10, len(item))
        for window in {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else ():
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) == window:
                    hit.update(range(i, i + n))
                    found.add(str(name))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def made_tables(spark):
    rnd = random.Random(11)
    some = lambda n, k: [rnd.choice("abcdefgh"[:k]) + rnd.choice(["", "é", "1"]) for _ in range(n)]
    items = [(i, " ".join(some(n, 3))) for i, n in enumerate([2, 3, 5, 9, 10, 11, 14, 25, 25, 40])]
    items += [(20, items[7][1]), (21, items[8][1].upper()), (22, None), (23, "  ,"), (24, " ".join(items[9][1].split()[5:19]))]
    texts = [None, "", " .,", items[0][1], items[9][1]]
    for _ in range(150):
        parts = some(rnd.choice([0, 4, 60]), rnd.choice([2, 8]))
        for _ in range(rnd.choice([0, 1, 3])):
            source = words(rnd.choice(items)[1])
            a = rnd.randrange(len(source) + 1)
            parts += source[a : a + rnd.choice([3, 9, 10, 11, 30])] + some(rnd.choice([0, 2]), 8)
        texts.append(rnd.choice([" ", ", ", "\n"]).join(parts))
    docs = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(3, texts[3], 0, "x")]
    return items, docs, spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string, n int, items string")


def test_counts_equal_a_search_for_every_window(spark):
    items, rows, benchmark, docs = made_tables(spark)
    got = sorted(tuple(r)[:6] for r in contamination(docs, benchmark).collect())
    assert got == sorted((i, *brute(t, items)) for i, t, *_ in rows)
    long_items = [x for x in items if len(words(x[1])) >= 10]
    got = sorted(tuple(r)[:6] for r in contamination(docs, benchmark.where("item_id in (4, 5, 6, 7, 8, 9, 20, 21, 24)")).collect())
    assert got == sorted((i, *brute(t, long_items)) for i, t, *_ in rows)


def test_passages_are_cut_and_clean_rows_stay(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    long = " ".join(f"w{i}" for i in range(30))
    rows = [(1, f"{long}. {passage.title()}! {long}", 5), (2, passage, 5), (3, long, None), (4, None, 5), (5, "", 5)]
    got = decontaminate(spark.createDataFrame(rows, "doc_id long, text string, items int"), benchmark).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(1, f"{long}. ! {long}", 5), *rows[2:]]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r)[:4] for r in contamination(docs, empty).collect()] == [(1, 2, 0, 0)]
    assert contamination(docs.limit(0), empty).count() == 0
