"""The jobs over whole tables for encoding and fill-in-the-middle. All texts are made up for this test."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from tokenizers import Tokenizer

from layercake.llm import queries
from tests.llm.test_fill_in_middle import ODD, plain_version


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_digests_equal_those_of_plain_versions(spark, folder):
    texts = [*ODD, "It's <|endoftext|> here", "a b  c\n" * 50]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = {r.doc_id: tuple(r)[1:] for r in queries.encoded_texts(spark, folder).collect()}
    cut = {r.doc_id: tuple(r)[1:] for r in queries.fill_in_middle_texts(spark, folder).collect()}
    assert len(encoded) == len(cut) == len(texts)
    for i, text in enumerate(texts):
        ids, same = library.encode(text or "", add_special_tokens=False).ids, digest((text or "").encode())
        assert encoded[i] == (len(ids), digest(np.array(ids, "<u4").tobytes()), same)
        *head, out = plain_version(text, i)
        assert cut[i] == (*head, digest(out.encode()), same)
