"""Byte-pair encoding through a trie against the tokenizers library. All texts are made up for these tests."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from layercake.llm import trie_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)
PARTS = ["a", "aa", " ", "  ", "-", "--", "=", "the", "ing", "tion", "\n", "é", "日", "́", "😀", "ÃÂ", "0", "<|endoftext|>", "'s", "\x1c", "\0", "ȴ", "Ᲊ"]
ODD = ["", None, " ", "a" * 5000, " x" * 3000, "-" * 700 + "é" * 700, "<|endoftext|><|endoftext|>", "Ᲊ ᲊ", "tail \n "]


def ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def by_library(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=14).map("".join) | st.text(max_size=20), max_size=4))
def test_ids_equal_the_librarys(texts):
    assert list(map(ids, trie_bpe.text_encoder(PATH)(texts))) == list(map(by_library, texts))


def test_long_texts_are_encoded_in_portions(monkeypatch):
    monkeypatch.setattr(trie_bpe, "PORTION", 50)
    monkeypatch.setattr(trie_bpe, "KEPT", 20)
    texts = ["".join(PARTS[i * 7 % 23] + " word"[: i % 6] for i in range(900)), *ODD, "It's 12 o'clock  somewhere, " * 40]
    assert list(map(ids, trie_bpe.text_encoder(PATH)(texts))) == list(map(by_library, texts))


def test_columns_keep_every_row_and_decode_to_the_text(spark):
    rows = [(i, text, "kept") for i, text in enumerate(ODD + PARTS)] + [(3, "again", "kept")] * 2 + [(None, "no id", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = docs.withColumn("packed", trie_bpe.encode("text", PATH)).withColumn("again", trie_bpe.decode("packed", PATH)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert ids(r.packed) == by_library(r.text) and r.again == (r.text or "") and r.ids == "kept"
    assert docs.limit(0).select(trie_bpe.encode("text", PATH)).collect() == []


def test_decoding_of_cut_characters_and_unknown_ids():
    decode = trie_bpe.ids_decoder(PATH)
    whole = by_library("日本 😀 Ᲊ")
    for start in range(len(whole)):
        for end in range(start, len(whole) + 1):
            part = whole[start:end]
            assert decode(np.array(part, "<u4").tobytes()) == LIBRARY.decode(part, skip_special_tokens=False)
    assert decode(np.array([64, 4_000_000_000, 65], "<u4").tobytes()) == LIBRARY.decode([64, 65]) and decode(None) is None


def test_other_kinds_of_tokenizers_are_refused(tmp_path):
    with open(PATH, encoding="utf-8") as f:
        spec = json.load(f)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec), encoding="utf-8")
    with pytest.raises(ValueError):
        trie_bpe.Vocabulary(str(tmp_path / "other.json"))
