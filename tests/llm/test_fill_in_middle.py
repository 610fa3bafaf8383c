"""Fill-in-the-middle texts against a plain version. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layercake.llm import fill_in_middle as fim

ODD = ["", None, "a", "é", "ab cd", "<P>x", "a<S", "S>", "\0\0", "日本 語abc", "x" * 9000 + "é" * 9000, "😀a😀", "a<M>b", "ẑZ{[`@", "tail\n\n"]


def plain_version(text, key, percent=90, suffix_first=20, sentinels=fim.SENTINELS):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(x in text for x in sentinels) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    p, s, m = sentinels
    spm = h[3] % 100 < suffix_first
    out = s + suffix + p + prefix + m + middle if spm else p + prefix + s + suffix + m + middle
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), out


@given(st.lists(st.text(st.sampled_from("aZ z{@é日😀\0\n<"), max_size=30), min_size=1, max_size=9))
def test_marks_agree_with_a_scan_of_the_characters(texts):
    raw = "|".join(texts).encode()
    data = np.zeros(len(raw) // 8 * 8 + 8, np.uint8)
    data[:len(raw)] = list(raw)
    ends, chars = map(fim.Marks, fim.marked(data.view("<u8")))
    at = [0]
    for unit in re.findall("[A-Za-z]+|[^A-Za-z]", raw.decode()):
        at.append(at[-1] + len(unit.encode()))
    places = np.arange(len(raw) + 1)
    assert (ends.find(np.arange(1, len(at))) + 1).tolist() == at[1:]
    assert ends.before(places).tolist() == [sum(x <= i for x in at[1:]) for i in places]
    assert chars.before(np.array(at)).tolist() == [len(raw[:i].decode()) for i in at]


def test_texts_are_cut_as_in_the_plain_version_and_restored(spark, monkeypatch):
    rows = [(None if i == 7 else i, text, "kept") for i, text in enumerate(ODD * 12)] + [(3, "é", "kept")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    got = docs.select("*", fim.fill_in_middle("text", "doc_id").alias("cut")).withColumn("again", fim.restored("cut.text", "cut.form")).collect()
    assert len(got) == len(rows) and {r.cut.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r.cut) == plain_version(r.text, r.doc_id)
        assert r.again == (r.text or "") and r.form == "kept"


def test_a_table_without_rows_gives_none(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(fim.fill_in_middle("text", "doc_id").alias("cut")).collect() == []


def test_other_rates_and_sentinels(spark):
    docs = spark.createDataFrame([(i, "Some words, <P> too") for i in range(40)], "doc_id long, text string")
    marks = ("[a]", "[b]", "[c]")
    got = docs.select("doc_id", "text", fim.fill_in_middle("text", "doc_id", percent=100, suffix_first_percent=0, sentinels=marks).alias("cut"))
    for r in got.withColumn("again", fim.restored("cut.text", "cut.form", marks)).collect():
        assert tuple(r.cut) == plain_version(r.text, r.doc_id, 100, 0, marks) and r.cut.form == "psm" and r.again == r.text


@pytest.mark.parametrize("marks", [("ab", "bc", "x"), ("aba", "<S>", "<M>"), ("x", "axb", "c")])
def test_sentinels_that_could_overlap_are_refused(marks):
    with pytest.raises(ValueError):
        fim.fill_in_middle(F.lit("a"), F.lit(1), sentinels=marks)
