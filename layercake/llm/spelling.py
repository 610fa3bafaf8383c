"""Spelling variants: words one character apart, the rarer ones led back to the common form.

Every word gets an end mark and is written in all its rotations. The rotation that begins behind an
edited character ends with that character, so all words that differ only there begin alike: they lie
side by side once rotations are sorted. Each rotation stands twice in that order, once whole, as the
word that lacks a character at this place, and once without its last character, as the word that has
one. A range then holds at most one word for each character of the alphabet, plus one, and a scan
over it tells every word's neighbours without writing out pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.llm.storage import stored

#: Letters of western European languages.
LETTERS = f"[A-Za-z{chr(0xC0)}-{chr(0xFF)}]+"
END = "\0"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column | str) -> Column:
    """The words of a text as an array: runs of letters, with A to Z in lower case. A null text has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(LETTERS), F.lit(0))


def _places(counts: DataFrame) -> DataFrame:
    """Every word at every place where it has a character, or lacks one that a neighbour has.

    ``range`` is what stands behind the place, the end mark and what stands before it; ``behind``
    tells how long the first part is. ``lacks`` marks whole rotations. ``first`` marks the first of
    equal characters in a row: dropping any of them gives the same word, which counts once.
    """
    marked = F.concat("word", F.lit(END))
    rotated = counts.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")).select(
        "word", "n", "at", (F.length("word") - F.col("at")).alias("behind"),
        F.concat(marked.substr(F.col("at") + 1, F.length(marked)), marked.substr(F.lit(1), F.col("at"))).alias("rotation"))
    changes = F.col("word").substr(F.col("at"), F.lit(1)) != F.col("word").substr(F.col("at") - 1, F.lit(1))
    return rotated.select("word", "n", "behind", F.explode(F.array(
        F.struct(F.col("rotation").alias("range"), F.lit(True).alias("lacks"), F.lit(False).alias("first")),
        F.struct(F.when(F.col("at") > 0, F.col("rotation").substr(F.lit(1), F.length("word"))).alias("range"),
                 F.lit(False).alias("lacks"), ((F.col("at") == 1) | changes).alias("first")),
    )).alias("x")).select("word", "n", "behind", "x.*").where(F.col("range").isNotNull())


def _neighbours(places: DataFrame) -> DataFrame:
    """For every word in a range with others: how many it meets there, and the most frequent of them."""
    order = Window.partitionBy("range", "behind").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    met = places.select(
        "word", "n", "lacks", "first", F.count("*").over(order).alias("all"), F.max("lacks").over(order).alias("lacking"),
        F.count_if("first").over(order).alias("firsts"), F.first("word").over(order).alias("top"), F.first("n").over(order).alias("top_n"),
        F.nth_value("word", 2).over(order).alias("next"), F.nth_value("n", 2).over(order).alias("next_n")).where(F.col("all") > 1)
    others = F.col("all") - 1 - F.col("lacking").cast("int") + (F.col("lacking") & F.col("first")).cast("int")
    is_top = F.col("word") == F.col("top")
    return met.select("word", "n", F.when(F.col("lacks"), F.col("firsts")).otherwise(others).alias("n_near"), F.struct(
        (-F.when(is_top, F.col("next_n")).otherwise(F.col("top_n"))).alias("less"),
        F.when(is_top, F.col("next")).otherwise(F.col("top")).alias("word")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """The end of every chain of forms, by (word, root). Each turn doubles the steps taken at once."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = roots.join(ahead, "root", "left")
        roots = stored(joined.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(occurrences: DataFrame, word_col: str = "word", min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Words with the common form that each seems to be a variant of.

    ``occurrences`` has a row for each time a word occurs. Words count if they have ``min_length``
    characters or more and occur ``min_count`` times or more; null ones don't. Two words are near if
    one inserted, deleted or replaced character makes them equal. Returns, for each word:

    * ``word``, ``n``: how often it occurs, and ``n_near``: how many words are near it;
    * ``form``, ``form_n``: the most frequent near word (of equal ones the first in character order) if
      it occurs ``ratio`` times as often or more, else null;
    * ``root``: where following the forms ends; the word itself if it has no form.
    """
    if ratio < 2:
        raise ValueError("forms must be more frequent than their variants")
    counts = stored(occurrences.select(F.col(word_col).alias("word")).where(F.length("word") >= min_length)
                    .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "spelling-words")
    alone = counts.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<less:bigint,word:string>").alias("best"))
    found = alone.unionByName(_neighbours(_places(counts))).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    common = -F.col("best.less") >= F.col("n") * ratio
    found = stored(found.select("word", "n", "n_near", F.when(common, F.col("best.word")).alias("form"),
                                F.when(common, -F.col("best.less")).alias("form_n")), "spelling-forms")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
