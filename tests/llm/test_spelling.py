"""Spelling variants against a comparison of all words. All words are made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from layercake.llm.spelling import spelling_variants, words


def near(a: str, b: str) -> bool:
    """Whether one edit makes them equal, by trying all deletions."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_version(occurrences, min_length, min_count, ratio):
    n = {w: c for w, c in Counter(occurrences).items() if w is not None and len(w) >= min_length and c >= min_count}
    by_word = {w: [x for x in n if near(w, x)] for w in n}
    form = {}
    for w, others in by_word.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None
    found = {}
    for w in n:
        root = w
        while form[root] is not None:
            root = form[root]
        found[w] = (form[w], root, n[w], len(by_word[w]), n.get(form[w]))
    return found


def as_dict(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_equals_a_comparison_of_all_words(spark):
    rnd = random.Random(3)
    pool = list({"".join(rnd.choice("aabé") for _ in range(rnd.randint(1, 5))) for _ in range(400)}) + ["", "\0", "a\0", "a\0\0", "\0a", "😀a", "a😀"]
    occurrences = [w for w in pool for _ in range(int(3 ** (rnd.random() * 6)))] + [None] * 5
    df = spark.createDataFrame([(w, "x") for w in occurrences], "w string, word string")
    for min_length, min_count, ratio in ((0, 1, 2), (3, 2, 10)):
        got = as_dict(spelling_variants(df, "w", min_length, min_count, ratio))
        assert got == plain_version(occurrences, min_length, min_count, ratio)
        assert any(root != form is not None for form, root, *_ in got.values()) or ratio == 10


def test_chains_of_forms_lead_to_the_last(spark):
    chain = ["planet", "planets", "planetsk", "planetska", "planetskar", "planetskare"]
    df = spark.createDataFrame([(w,) for i, w in enumerate(chain) for _ in range(3 ** i)], "word string")
    got = as_dict(spelling_variants(df, min_length=5, min_count=1, ratio=3))
    assert {x[1] for x in got.values()} == {chain[-1]} and [got[w][0] for w in chain] == [*chain[1:], None]


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_words_of_a_text(spark):
    texts = [("Straße ÉCOLE don't x1y",), (None,), ("",), ("日本 — 12",)]
    got = spark.createDataFrame(texts, "text string").select(words("text").alias("w")).collect()
    assert [r.w for r in got] == [["straße", "École", "don", "t", "x", "y"], [], [], []]
    assert spark.createDataFrame(texts, "text string").select(F.explode(words("text"))).count() == 6
