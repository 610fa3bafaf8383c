"""The corpus pipeline on a small table. All texts are made up for these tests."""

from __future__ import annotations

import random
import zlib

import numpy as np

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, folder):
    rnd = random.Random(6)
    words = lambda n: " ".join(rnd.choice("klmnprst") + rnd.choice("aeiou") + rnd.choice("klmnprst") + rnd.choice("aeiou") for _ in range(n))
    clean = [words(80) for _ in range(120)]
    item, passage = words(15), words(60)
    near = clean[0].split()
    near[40] = "changed"
    extra = {200: " ".join(near), 201: clean[1], 202: f"{clean[2]}x {item} {words(80)}", 203: item, 204: f"{words(90)}\n{passage}", 205: f"{words(90)}\n{passage}\n{words(9)}",
             206: None, 207: ""}
    toxic = {300 + i: words(30) + " grokzit vurxen " + words(30) for i in range(60)}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in [*enumerate(clean), *extra.items(), *toxic.items()]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(folder + "/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 300)) for i, *_ in rows if i < 100 or 300 <= i < 350], "doc_id long, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(folder + "/benchmark.parquet")

    kept, seen = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder).checkpoint()
        assert kept.columns == docs.columns, name
        seen.append({r.doc_id: r.text for r in kept.collect()})
    toxic_left, lines_left, groups_left, last = seen
    assert set(toxic_left) == set(range(120)) | set(extra)
    assert passage in lines_left[204] and passage not in lines_left[205] and 201 not in lines_left
    assert 200 not in groups_left and 0 in groups_left
    assert item not in last[202] and 203 not in last and all(last[i] == clean[i] for i in range(120))
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(last)
    assert all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in pieces)


def test_one_row_stays_of_near_copies_with_repeated_and_missing_ids(spark, folder):
    rnd = random.Random(8)
    words = lambda: [rnd.choice("klmnprst") + rnd.choice("aeiou") + rnd.choice("klmnprst") + rnd.choice("aeiou") for _ in range(80)]
    first, second, third = words(), words(), words()
    near = lambda text, at: " ".join([*text[:at], "changed", *text[at + 1 :]])
    first, second, third, *copies = *map(" ".join, (first, second, third)), near(first, 20), near(first, 40), near(first, 60), near(third, 30)
    rows = [(1, first), (1, first), (None, copies[0]), (None, copies[1]), (5, copies[2]), (5, second), (None, third), (None, third), (None, copies[3]), (7, None)]
    left = [tuple(r) for r in corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()]
    assert len(left) == 4 and {(1, first), (5, second), (7, None)} < set(left)
    assert [text in (third, copies[3]) for i, text in left if i is None] == [True]
