"""Line runs against a comparison of all runs. All texts are made up for these tests."""

from __future__ import annotations

import random

from layercake.llm.line_dedup import dedup_lines


def brute(rows, least):
    """Delete lines of maximal repeated runs wherever an equal run begins earlier."""
    docs = [(i, [(n, line) for n, line in enumerate((t or "").split("\n")) if line.split()], t) for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))]
    place = [(d, i) for d, (_, lines, _) in enumerate(docs) for i in range(len(lines))]
    gone = set()
    for d, i in place:
        for e, j in place:
            if (e, j) < (d, i):
                n = 0
                while i + n < len(docs[d][1]) and j + n < len(docs[e][1]) and docs[d][1][i + n][1] == docs[e][1][j + n][1]:
                    n += 1
                if sum(len(line.split()) for _, line in docs[d][1][i : i + n]) >= least:
                    gone.update((d, docs[d][1][k][0]) for k in range(i, i + n))
    return [(i, None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (d, n) not in gone)) for d, (i, _, t) in enumerate(docs)]


def test_deleted_lines_equal_those_of_all_runs(spark):
    rnd = random.Random(8)
    pool = [" ".join(rnd.choice("abcdefgh") for _ in range(rnd.choice([1, 2, 5, 12]))) for _ in range(25)]
    shared = [[rnd.choice(pool) for _ in range(rnd.choice([1, 4, 9, 17]))] for _ in range(6)]
    rows = [(None, "x"), (900, None), (901, ""), (902, "\n \n")]
    for i in range(60):
        lines = []
        for _ in range(rnd.choice([1, 2, 4])):
            lines += rnd.choice(shared)[rnd.choice([0, 0, 1]) :] + [f"only {i} é"] * rnd.choice([0, 1]) + [rnd.choice(["", " ", *pool])]
        rows.append((i * 7 % 61, "\n".join(lines) + rnd.choice(["", "\n"])))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, line int, removed_lines string")
    got = {r.doc_id: r.text for r in dedup_lines(docs.repartition(3), min_words=10).collect()}
    strip = lambda t: t and t.rstrip("\n")
    assert {i: strip(t) for i, t in got.items()} == {i: strip(t) for i, t in brute(rows, 10)}
    assert sum(map(len, filter(None, got.values()))) < 0.7 * sum(len(t or "") for _, t in rows)


def test_clean_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b\nc", None), (2, "c\na b", 3)], "doc_id long, text string, n int")
    assert sorted(tuple(r) for r in dedup_lines(docs).collect()) == [(1, "a b\nc", None, 0, 0), (2, "c\na b", 3, 0, 0)]
    assert dedup_lines(docs.limit(0)).count() == 0
