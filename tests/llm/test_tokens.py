"""Token encoding, Simple-8b files and packing. All texts are made up for these tests."""

from __future__ import annotations

import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from layercake.llm import simple8b
from layercake.llm.packing import best_fit, pack_documents
from layercake.llm.token_files import read_token_files, write_token_files
from layercake.llm.tokens import encoder, texts_encoder

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, " ", "a  b\n\n c", "\ta  b", "x\x1c  y", "It's <|endoftext|> 12 é ́x", "Ünï ÇA\r\n日本 語", "tail  \n "]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_ids_equal_those_of_the_whole_text(path):
    from tokenizers import Tokenizer

    whole, encode = Tokenizer.from_file(path), encoder(path)

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from(" \n\t\r\x0b\x1c  abAB.,;ß'sé́1?!<|>σΣ"), max_size=30) | st.text(max_size=20))
    def same(text):
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids

    same()
    for text in ODD[3:]:
        same.hypothesis.inner_test(text)


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_texts_encoded_together_equal_single_ones(path):
    texts = [*ODD, "x" * 300, "one, two", "one two", " one"]
    assert list(map(bytes, texts_encoder(path)(texts))) == list(map(encoder(path), texts))


def test_splitter_is_not_run_for_every_new_word(monkeypatch):
    import tokenizers

    model = tokenizers.Tokenizer.from_file(BYTES).model
    expected = encoder(BYTES)("a plain text, 12 words")
    monkeypatch.setattr(tokenizers, "Tokenizer", SimpleNamespace(from_file=lambda path: SimpleNamespace(model=model)))
    texts_encoder.cache_clear()
    assert list(map(bytes, texts_encoder(BYTES)(["a plain text, 12 words"]))) == [expected]
    texts_encoder.cache_clear()


def test_lower_case_words_need_no_splitter_either(monkeypatch):
    import tokenizers

    whole = tokenizers.Tokenizer.from_file(WORDS)
    expected = whole.encode("A plain text, it's ÉCOLE 12\nwords", add_special_tokens=False).ids
    monkeypatch.setattr(tokenizers, "Tokenizer", SimpleNamespace(from_file=lambda path: SimpleNamespace(model=whole.model)))
    texts_encoder.cache_clear()
    assert [np.frombuffer(x, "<u4").tolist() for x in texts_encoder(WORDS)(["A plain text, it's ÉCOLE 12\nwords"])] == [expected]
    texts_encoder.cache_clear()


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_plain_and_odd_texts_of_one_portion_equal_the_library(path):
    from tokenizers import Tokenizer

    texts = ["a\0b c", "\0", "x\xa0 y z", "x\u2003  y", "à la\x1c b", "plain words", "ΟΔΟΣ Σ", "e\u0301 e \u0301", " <|endoftext|> a", "", "\n\n \n b", "plain  words "] * 2
    whole = Tokenizer.from_file(path)
    assert [np.frombuffer(x, "<u4").tolist() for x in texts_encoder(path)(texts)] == [whole.encode(x, add_special_tokens=False).ids for x in texts]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 70000) | st.just(1), max_size=400), st.integers(1, 12))
def test_simple8b_round_trip(values, times):
    values = np.array(values * times, np.uint64)
    words, starts = simple8b.pack(values)
    assert np.array_equal(simple8b.unpack(words), values)
    for block, at in enumerate(starts):
        assert np.array_equal(simple8b.unpack(words[at:])[: simple8b.BLOCK], values[block * simple8b.BLOCK :][: simple8b.BLOCK])


def made_docs(spark):
    rnd = random.Random(5)
    texts = ODD + [" ".join(rnd.choice(["alpha", "Beta,", "γ", "12"]) for _ in range(rnd.choice([1, 30, 700, 9000]))) for _ in range(60)]
    rows = [(i * 37 % 101, t, 0, "x") for i, t in enumerate(texts)] + [(5, "again", 0, "x"), (5, "again", 0, "x")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, length int, file string").repartition(4)


def test_token_files_round_trip(spark, folder):
    rows, docs = made_docs(spark)
    rows = [r for r in rows if r[0] != 5] + [r for r in rows if r[1] == "again"]  # equal ids hold equal texts here
    docs = docs.where("doc_id <> 5 or text = 'again'")
    got = read_token_files(write_token_files(docs, BYTES, folder + "/ids"), with_ids=True).orderBy("start").collect()
    at = 0
    for (doc_id, text, *_), r in zip(sorted(rows, key=lambda r: r[0]), got, strict=True):
        ids = np.r_[np.frombuffer(encoder(BYTES)(text), "<u4"), 0].astype("<u4")
        assert (r.id, r.start, r.n_tokens, r.ids_crc32, r.ids) == (doc_id, at, len(ids), zlib.crc32(ids.tobytes()), ids.tolist())
        at += len(ids)


def test_packing_fills_sequences_without_gaps(spark):
    rows, docs = made_docs(spark)
    got = pack_documents(docs, WORDS, with_ids=True).collect()
    assert sorted(r.doc_id for r in got if r.piece == 0) == sorted(r[0] for r in rows)
    assert sorted(sum(([*r.ids] for r in got), [])) == sorted(sum(([*np.frombuffer(encoder(WORDS)(t), "<u4").tolist(), 0] for _, t, *_ in rows), []))
    by_sequence = {}
    for r in got:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.start == 2048 * r.piece
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 2048


@given(st.lists(st.integers(1, 40), max_size=80))
def test_plan_is_best_fit_decreasing(lengths):
    rooms = []
    for x in sorted(lengths, reverse=True):
        fit = min((r for r in rooms if r >= x), default=None)
        if fit is None:
            rooms.append(40 - x)
        else:
            rooms[rooms.index(fit)] -= x
    assert best_fit({x: lengths.count(x) for x in set(lengths)}, 40)[1] == len(rooms)


def test_empty_table(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, WORDS).count() == read_token_files(write_token_files(docs, BYTES, folder + "/ids")).count() == 0
