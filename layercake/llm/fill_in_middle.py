"""Fill-in-the-middle training texts: the end of a text moves before its middle.

A text is cut at two places between units: runs of the letters A to Z, and single other characters.
Finding the k-th unit's end in UTF-8 needs no loop over characters. Eight bytes at a time are seen as
one unsigned integer; a few additions and masks set the top bit of every byte that ends a unit. Bit
counts of these words, summed up, tell the word that holds the k-th end, and dropping the word's
lowest bits tells the byte. A whole batch of texts is one such array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
#: Bytes of text seen at a time; a longer text is seen alone.
PORTION = 1 << 23
ONES, TOPS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
CUT = "units long, form string, prefix_chars long, middle_chars long, text string"


def _next_byte(marks: np.ndarray) -> np.ndarray:
    """Marks moved to the byte before, across words."""
    moved = marks >> np.uint64(8)
    moved[:-1] |= marks[1:] << np.uint64(56)
    return moved


def marked(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the bytes that end a unit, and of those that begin a character.

    ``data`` holds UTF-8 as little-endian 64-bit words; a mark is the top bit of its byte.
    """
    continues = data & ~(data << np.uint64(1)) & TOPS
    folded = (data | ONES * np.uint64(0x20)) & ~TOPS
    letters = (folded + ONES * np.uint64(0x80 - ord("a"))) & ~(folded + ONES * np.uint64(0x7F - ord("z"))) & ~data & TOPS
    return TOPS & ~(letters & _next_byte(letters)) & ~_next_byte(continues), TOPS & ~continues


class Marks:
    """Counts marks before a byte and finds the byte of a mark, for many at once."""

    def __init__(self, words: np.ndarray):
        self.words = np.append(words, np.uint64(0))
        self.upto = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many marks the bytes before each position have."""
        word = at >> 3
        later = self.words[word] >> (8 * (at & 7)).astype(np.uint64)
        return self.upto[word] - np.bitwise_count(later)

    def find(self, number: np.ndarray) -> np.ndarray:
        """The position of each mark, by its number from 1."""
        word = np.searchsorted(self.upto, number)
        left = self.words[word]
        drop = number - self.upto[word] + np.bitwise_count(left) - 1
        for step in range(7):
            left = np.where(drop > step, left & (left - np.uint64(1)), left)
        lowest = left & (~left + np.uint64(1))
        return word * 8 + (np.bitwise_count(lowest - np.uint64(1)) >> 3)


def _rearranged(texts: pa.Array, first: np.ndarray, second: np.ndarray, forms: list[str], sentinels: tuple[str, str, str]) -> pa.Array:
    """Texts without nulls, cut and put together as their forms say."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    begin, size = offsets[0], int(offsets[-1] - offsets[0])
    data = np.zeros(size // 8 * 8 + 8, np.uint8)
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], np.uint8, size, begin)
    start, stop = offsets[:-1] - begin, offsets[1:] - begin
    ends, chars = marked(data.view("<u8"))
    last = stop[stop > start] - 1  # a text's last byte ends a unit, whatever the next text begins with
    np.bitwise_or.at(ends, last >> 3, np.uint64(0x80) << (8 * (last & 7)).astype(np.uint64))
    ends, chars = Marks(ends), Marks(chars)

    skipped = ends.before(start)
    units = ends.before(stop) - skipped
    a, b = first % (units + 1), second % (units + 1)
    cuts = [np.where(k, ends.find(np.maximum(skipped + k, 1)) + 1, start) for k in (np.minimum(a, b), np.maximum(a, b))]
    at = [chars.before(x) for x in (start, *cuts)]
    plain = np.array([form == "plain" for form in forms], bool)

    raw, (p, s, m) = data.tobytes(), (x.encode() for x in sentinels)
    made = []
    for form, i, j, k, end in zip(forms, start.tolist(), cuts[0].tolist(), cuts[1].tolist(), stop.tolist(), strict=True):
        if form == "plain":
            made.append(raw[i:end])
        elif form == "psm":
            made.append(b"".join((p, raw[i:j], s, raw[k:end], m, raw[j:k])))
        else:
            made.append(b"".join((s, raw[k:end], p, raw[i:j], m, raw[j:k])))
    return pa.StructArray.from_arrays(
        [pa.array(units), pa.array(forms, pa.string()), pa.array(at[1] - at[0], mask=plain), pa.array(at[2] - at[1], mask=plain), pa.array(made, pa.string())],
        ["units", "form", "prefix_chars", "middle_chars", "text"])


def _portions(texts: pa.Array):
    """Ranges of rows whose texts have a bounded size together."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    start = total = 0
    for row, size in enumerate(sizes.tolist()):
        if total and total + size > PORTION:
            yield start, row
            start, total = row, 0
        total += size
    yield start, len(sizes)


def fill_in_middle(text: Column | str, key: Column | str, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20,
                   sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """Cut a text in three at random and put its middle last.

    ``key`` and ``seed`` decide the cuts and the form; rows of equal text and key come out alike, and
    a null key counts as an empty one. The result is a struct:

    * ``units``: the text's units (0 for a null or empty text);
    * ``form``: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``;
    * ``prefix_chars``, ``middle_chars``: characters of these parts, null in plain texts;
    * ``text``: the three parts behind ``sentinels``, or the unchanged text if it is plain.

    ``percent`` of all texts are rearranged, ``suffix_first_percent`` of those as ``spm``. Texts that
    are null, empty or hold a sentinel stay plain. :func:`restored` gives the text back.
    """
    for one in sentinels:
        for other in sentinels:
            if (one != other and other in one) or any(one.endswith(other[:n]) for n in range(1, len(other))):
                raise ValueError(f"{other!r} can begin within {one!r}, so a text couldn't be told from its sentinels")
    text, key = (F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in (text, key))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key), 256)
    first, second, chance, order = (F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25))
    stays = (text == "") | (chance % 100 >= percent)
    for one in sentinels:
        stays |= text.contains(F.lit(one))
    form = F.when(stays, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")

    @F.arrow_udf(CUT)
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array, forms: pa.Array) -> pa.Array:
        first, second, forms = first.to_numpy(), second.to_numpy(), forms.to_pylist()
        return pa.concat_arrays([_rearranged(texts.slice(a, b - a), first[a:b], second[a:b], forms[a:b], sentinels) for a, b in _portions(texts)])

    return cut(text, first, second, form)


def restored(text: Column | str, form: Column | str, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The original of a text from :func:`fill_in_middle`, from the text and its form alone."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    parts = F.split(text, "|".join(f"\\Q{x}\\E" for x in sentinels))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))
