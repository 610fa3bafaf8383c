"""Distributed ranks against a brute-force rank, with ties and null values."""

from __future__ import annotations

import random

from layercake.operators.ranking import global_rank, top_k_with_ties


def _brute(values):
    non_null = [v for v in values if v is not None]
    return [1 + sum(1 for w in non_null if w > v) if v is not None else 1 + len(non_null) for v in values]


def test_global_rank_matches_brute_force(spark):
    rnd = random.Random(7)
    values = [rnd.choice(range(40)) + 0.5 if rnd.random() > 0.1 else None for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r["id"]: r["rank"] for r in global_rank(df, "v", ranges=8).collect()}
    want = dict(enumerate(_brute(values)))
    assert got == want


def test_top_k_keeps_ties(spark):
    values = [9.0, 9.0, 8.0, 7.0, 7.0, 7.0, 1.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    ranks = dict(enumerate(_brute(values)))
    for k in (1, 2, 3, 4, 6, 7, 8, 20):
        got = {r["id"]: r["rank"] for r in top_k_with_ties(df, "v", k).collect()}
        assert got == {i: r for i, r in ranks.items() if r <= k}, k


def test_pruned_pair_counts_match_brute_force(spark):
    from collections import Counter
    from itertools import combinations

    from layercake.plans.reports import product_pair_cooccurrence

    # Made-up fact lines: 60 orders over 15 products with skewed popularity and repeats.
    rnd = random.Random(11)
    lines = []
    for o in range(60):
        for i in range(1 + rnd.randrange(6)):
            p = f"p{min(rnd.randrange(15), rnd.randrange(15)):02d}" if rnd.random() > 0.05 else None
            lines.append((f"o{o}", i + 1, p))
    fact = spark.createDataFrame(lines, "order_id string, order_item_id int, product_id string")
    per_order = {}
    for o, _, p in lines:
        if p is not None:
            per_order.setdefault(o, set()).add(p)
    pairs = Counter(pr for ps in per_order.values() for pr in combinations(sorted(ps), 2))
    for k, probe in ((3, 2), (5, 4), (20, 200)):
        got = {(r["product_a"], r["product_b"]): (r["n_orders"], r["rank"])
               for r in product_pair_cooccurrence(fact, k=k, probe=probe).collect()}
        want = {pr: (n, 1 + sum(1 for m in pairs.values() if m > n)) for pr, n in pairs.items()}
        assert got == {pr: v for pr, v in want.items() if v[1] <= k}, (k, probe)
