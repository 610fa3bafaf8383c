"""Byte-pair encoding and decoding of text columns, with the prefixes that words share encoded once.

The last token of a word's encoding depends on the word alone, and so does that of each of its
prefixes: dropping an encoding's last token leaves the encoding of what is before it. So the
distinct words of a portion of texts go through a trie, depth first. Every node keeps the last
token of its prefix: the token ending there that no merge would have joined with the last token
before it. Words that begin alike share those nodes; a word's ids are read back from its end.

Texts are encoded where they lie, without a shuffle. A null text is empty and gives no ids.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level tokenizers split texts into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters that all Unicode versions class alike. For others the tokenizer's own splitter is asked.
SETTLED = re.compile("[%s]*" % "".join(f"{chr(first)}-{chr(last)}" for first, last in (
    (0, 0x557), (0x2010, 0x2064), (0x20A0, 0x20B0), (0x3000, 0x9FA5), (0xAC00, 0xD7A3), (0x1F300, 0x1F5FF))))
#: A place between two words, whatever surrounds it.
GAP = re.compile(r"(?<=[^\s]) (?=[^\s])")
#: Characters of text encoded at a time, and words kept from one portion to the next.
PORTION, KEPT = 1_000_000, 200_000


def byte_of_char() -> dict[str, int]:
    """Tokenizer files write bytes as printable characters: most as themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """The tokens and merges of a byte-level BPE model in a tokenizers JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        odd = [x for x in spec["added_tokens"] if x["single_word"] or x["lstrip"] or x["rstrip"] or x["normalized"]]
        if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]
                or spec["normalizer"] or spec["post_processor"] or model["dropout"] or model.get("ignore_merges") or odd):
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
        chars = byte_of_char()
        self.added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.id_of = {bytes(map(chars.__getitem__, token)): i for token, i in model["vocab"].items() if token not in self.added}
        self.bytes_of = {i: token for token, i in self.id_of.items()} | {i: x.encode() for x, i in self.added.items()}
        #: The rank at which two tokens merge, and the merge that makes each token.
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        self.edges: tuple[dict, dict] = {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (bytes(map(chars.__getitem__, x)) for x in (pair.split(" ") if isinstance(pair, str) else pair))
            a, b = self.id_of[left], self.id_of[right]
            self.rank[a, b] = rank
            self.made.setdefault(self.id_of[left + right], (rank, a, b))

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one edge of ``token`` while it is built, each with the rank that ends it, first to last."""
        if token not in self.edges[side]:
            found, part = [(token, len(self.rank))], token
            while part in self.made:
                rank, *parts = self.made[part]
                part = parts[side]
                found.append((part, rank))
            self.edges[side][token] = found[::-1]
        return self.edges[side][token]

    def first_merge_across(self, a: int, b: int) -> int | None:
        """The rank at which a merge joins bytes of ``a`` and ``b`` when ``b`` follows ``a``; None if none does.

        Merges go by rank, equal ones from left to right: a merge across comes after one inside ``a``
        and before one inside ``b`` of the same rank.
        """
        left, right = self.edge(a, 1), self.edge(b, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            rank = self.rank.get((x, y))
            if rank is not None and rank < x_ends and rank <= y_ends:
                return rank
            if i + 1 == len(left) and j + 1 == len(right):
                return None
            if x_ends <= y_ends and i + 1 < len(left):
                i += 1
            else:
                j += 1


def word_encoder(vocabulary: Vocabulary) -> Callable[[Iterable[bytes]], dict[bytes, bytes]]:
    """A function from distinct words to the ids of each, as little-endian 32-bit integers."""
    # A token that its own bytes don't give is never an encoding's last one.
    usable = {text: i for text, i in vocabulary.id_of.items()
              if i not in vocabulary.made or vocabulary.first_merge_across(*vocabulary.made[i][1:]) == vocabulary.made[i][0]}
    size_of = {i: len(text) for text, i in usable.items()}
    sizes = defaultdict(set)
    for text in usable:
        sizes[text[-3:]].add(len(text))
    # By the three bytes that end a prefix: the sizes that its last token can have, longest first.
    longest_first = {end: tuple(sorted(x | {2, 1}, reverse=True)) for end, x in sizes.items()}

    @lru_cache(1 << 18)
    def apart(a: int, b: int) -> bool:
        return vocabulary.first_merge_across(a, b) is None

    def encode(words: Iterable[bytes]) -> dict[bytes, bytes]:
        found = {}
        before, last = b"", []  # the path from the root to the current node, and the last token at each of its nodes
        for word in sorted(words):  # this order visits the trie's nodes depth first
            del last[len(commonprefix((before, word))):]
            for end in range(len(last) + 1, len(word) + 1):
                for size in longest_first.get(word[max(end - 3, 0):end], (2, 1)):
                    start = end - size
                    if start < 0:
                        continue
                    token = usable.get(word[start:end])
                    if token is not None and (not start or apart(last[start - 1], token)):
                        last.append(token)
                        break
            ids, end = array("I"), len(word)
            while end:
                ids.append(last[end - 1])
                end -= size_of[last[end - 1]]
            ids.reverse()
            found[word] = ids.tobytes()
            before = word
        return found

    return encode


@lru_cache(2)
def text_encoder(path: str) -> Callable[[Iterable[str | None]], list[bytearray]]:
    """A function from texts to the packed ids of each, for the tokenizer in ``path``."""
    import regex
    from tokenizers.pre_tokenizers import ByteLevel

    vocabulary = Vocabulary(path)
    encode_words = word_encoder(vocabulary)
    split, splitter = regex.compile(WORDS).findall, ByteLevel(add_prefix_space=False)
    special = re.compile("|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True))) or "(?!)")
    known: dict[str, bytes] = {}

    def words_of(text: str) -> list[str]:
        if text.isascii() or SETTLED.fullmatch(text):
            return split(text)
        return [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)]

    def encode_portion(texts: list[str]) -> list[bytes]:
        nonlocal known
        words = list(map(words_of, texts))
        distinct = set().union(*words)
        new = {word.encode(): word for word in distinct.difference(known)}
        known.update((new[word], ids) for word, ids in encode_words(new).items())
        found = [b"".join(map(known.__getitem__, x)) for x in words]
        if len(known) > KEPT:
            known = {word: known[word] for word in distinct} if len(distinct) < KEPT else {}
        return found

    def pieces(text: str) -> Iterable[tuple[str, bytes]]:
        """A text's ordinary parts of bounded length, each with the id of the special token behind it, if any."""
        at = 0
        for stop in [*special.finditer(text), None]:
            end = stop.start() if stop else len(text)
            while gap := GAP.search(text, at + PORTION, end) if end - at > PORTION else None:
                yield text[at:gap.start()], b""
                at = gap.start()
            yield text[at:end], array("I", [vocabulary.added[stop[0]]]).tobytes() if stop else b""
            at = stop.end() if stop else end

    def encode(texts: Iterable[str | None]) -> list[bytearray]:
        found: list[bytearray] = []
        waiting, size = [], 0

        def finish() -> None:
            for (row, _, special_id), ids in zip(waiting, encode_portion([part for _, part, _ in waiting]), strict=True):
                if row == len(found):
                    found.append(bytearray())
                found[row] += ids + special_id
            waiting.clear()

        for row, text in enumerate(texts):
            for part, special_id in pieces(text or ""):
                waiting.append((row, part, special_id))
                size += len(part)
                if size > PORTION:
                    finish()
                    size = 0
        finish()
        return found

    return encode


def encode(text: Column | str, tokenizer: str) -> Column:
    """The token ids of a text, packed as little-endian unsigned 32-bit integers (four bytes an id).

    ``tokenizer`` is the path of a byte-level BPE model in a tokenizers JSON file, which every
    executor can read. Its special tokens are recognised in texts, and none is added.
    """
    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array(text_encoder(tokenizer)(text.as_py() for text in texts), pa.binary())

    # Called so, Spark encodes once however often the column is used.
    return ids.asNondeterministic()(text)


@lru_cache(2)
def ids_decoder(path: str) -> Callable[[bytes | None], str | None]:
    """A function from packed ids to their text, for the tokenizer in ``path``."""
    bytes_of = Vocabulary(path).bytes_of

    def decode(ids: bytes | None) -> str | None:
        return None if ids is None else b"".join([bytes_of.get(i, b"") for i in memoryview(ids).cast("I")]).decode("utf-8", "replace")

    return decode


def decode(ids: Column | str, tokenizer: str) -> Column:
    """The text of packed ids; null stays null.

    Ids that the tokenizer doesn't have are left out. Bytes that aren't UTF-8, as where ids were
    cut within a character, become U+FFFD.
    """
    @F.arrow_udf("string")
    def texts(packed: pa.Array) -> pa.Array:
        return pa.array((ids_decoder(tokenizer)(ids.as_py()) for ids in packed), pa.string())

    return texts(ids)
