"""Shards, URL verdicts and vector search. All rows are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from layercake.llm.sharding import assign_shards, permuted
from layercake.llm.url_filter import Rule, judge
from layercake.llm.vector_search import nearest

RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "com", "/de/")]


@pytest.mark.parametrize("n", [1, 2, 3, 7, 50, 1000, 1025])
def test_permutation_is_one_to_one(spark, n):
    places = [r[0] for r in spark.range(n).select(permuted(F.col("id"), n, 3)).collect()]
    assert sorted(places) == list(range(n)) and (n < 50 or places != sorted(places))


def test_shards_are_even_and_repeatable(spark):
    rows = [(i // 2 if i % 9 else None, "same" if i % 3 else str(i)) for i in range(700)]
    docs = spark.createDataFrame(rows, "key long, text string")
    got = assign_shards(docs, "key", "text", shards=40).collect()
    assert sorted(map(repr, ((r.key, r.text) for r in got))) == sorted(map(repr, rows))
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(40)}
    assert all(x == list(range(len(x))) and len(x) in (17, 18) for x in slots.values())
    again = assign_shards(docs.repartition(7), "key", "text", shards=40).collect()
    assert sorted(map(repr, got)) != [] and sorted((repr((r.key, r.text)), r.shard, r.slot) for r in got) == sorted((repr((r.key, r.text)), r.shard, r.slot) for r in again)
    assert assign_shards(docs.limit(0), "key", shards=4).count() == 0


def test_url_parts_and_rules(spark):
    urls = {None: ("", "", None), "": ("", "", None), "no scheme/es/": ("", "", None), "http://A.Example.ORG/es/1?x=/de/": ("a.example.org", "/es/1", "example.org/es/"),
            "https://example.org/ES/": ("example.org", "/ES/", "org/"), "x://org": ("org", "", None), "https://borg/": ("borg", "/", None),
            "https://x.com/de/#a": ("x.com", "/de/", "com/de/"), "https://x.com?a://b/de/": ("x.com", "", None), "a://b://c/d": ("b:", "//c/d", None)}
    got = judge(spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "id int, url string, label int"), RULES).orderBy("id").collect()
    assert [(r.host, r.path, r.rule) for r in got] == list(urls.values())
    assert all(r.verdict == ("allow" if r.rule == "org/" else "block") for r in got if r.rule) and {r.verdict for r in got} <= {"allow", "block"}


def test_trees_learn_from_labelled_urls(spark):
    rnd = random.Random(2)
    made = [(f"https://site{rnd.randrange(99)}.net/" + ("/".join(str(rnd.randrange(10**6)) for _ in range(5)) if i % 2 else "news"), "block" if i % 2 else "allow") for i in range(600)]
    labelled = spark.createDataFrame(made[:400], "url string, verdict string")
    got = judge(spark.createDataFrame(made[400:], "url string, verdict string").withColumnRenamed("verdict", "truth"), [], labelled=labelled)
    assert got.where("truth = verdict").count() >= 195
    assert {r.verdict for r in judge(spark.createDataFrame([("x",)], "url string"), []).collect()} == {"allow"}


def test_search_finds_nearly_all_neighbours(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((30, 24))
    rows = [(i, (base[i % 30] + 0.4 * rng.standard_normal(24)).tolist(), 1.0) for i in range(900)]
    rows += [(1000, rows[0][1], 1.0), (0, rows[0][1], 1.0)]
    odd = [(2000, None, 0.0), (2020, [], 0.0), (2040, [0.0] * 24, 0.0), (2060, [None] + [1.0] * 23, 0.0), (2080, [float("nan")] * 24, 0.0), (None, [1.0] * 24, 0.0), (2100, [1.0, 2.0], 0.0)]
    got = nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score double"), F.col("vec_id") % 20 == 0, k=10).collect()
    ids, all_ = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    found = total = 0
    for q in sorted(set(ids[ids % 20 == 0])):
        exact = all_ @ all_[list(ids).index(q)]
        order = [j for j in np.lexsort((ids, -exact)) if ids[j] != q][:10]
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own][:10] == list(range(1, 11)) and all(abs(r.score - exact[list(ids).index(r.vec_id)]) < 1e-9 for r in own)
        found += len({r.vec_id for r in own} & set(ids[order].tolist()))
        total += 10
    assert found >= 0.97 * total and not {r.query_id for r in got} & {2000, 2020, 2040, 2060, 2080, 2100}
