"""Allow or block URLs: by rules where one fits, else by boosted trees on how the URL looks.

The trees learn from labelled URLs. All features and the suffix statistics are column
expressions, and training and scoring run inside Spark.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.llm.storage import stored

FEATURES = ("url_length", "host_length", "host_depth", "path_depth", "digit_share", "entropy", "parameters", "suffix_blocked", "suffix_known")


class Rule(NamedTuple):
    """A verdict (allow or block) for a host with all its subdomains and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))


def url_host(url: Column) -> Column:
    """The host with A-Z in lower case; port and user name, if any, stay."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path, without query and fragment."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null. For short lists of rules."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _lexical(urls: DataFrame) -> DataFrame:
    """Add the features that the URL alone decides, and its host's suffix."""
    url, size = F.coalesce("url", F.lit("")), F.greatest(F.length(F.coalesce("url", F.lit(""))), F.lit(1))
    count = lambda text, c: F.length(text) - F.length(F.replace(text, c, F.lit("")))
    share = lambda c: count(url, c) / size
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.withColumns({
        "url_length": F.length(url),
        "host_length": F.length("host"),
        "host_depth": count(F.col("host"), F.lit(".")),
        "path_depth": count(F.col("path"), F.lit("/")),
        "digit_share": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "entropy": F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda s, c: s - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c)))),
        "parameters": F.when(query == "", 0).otherwise(count(query, F.lit("&")) + 1),
        "suffix": F.substring_index("host", ".", -1),
    })


def judge(urls: DataFrame, rules: Sequence[Rule], url_col: str = "url", labelled: DataFrame | None = None,
          max_training_rows: int = 200_000, trees: int = 20, depth: int = 4) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to every URL.

    The longest rule that fits decides; ``rule`` names it. Otherwise boosted trees do, trained on
    ``labelled`` (url, verdict) or, without it, on the URLs that a rule decides. Trees are fitted
    on about ``max_training_rows`` of these at most, chosen by hash; suffix statistics use all. If
    the labels have one verdict only, that one holds for all, and allow if there are none. A null
    URL and one without ``://`` have an empty host and path and are judged like others. Existing
    columns of the added names are replaced.
    """
    keep = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    rows = urls.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(f"`{url_col}`").cast("string").alias("url"))

    def parsed(df: DataFrame) -> DataFrame:
        return _lexical(df.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}))

    ruled = parsed(rows).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    known = parsed(labelled.select("url", "verdict")) if labelled is not None else ruled.withColumn("verdict", F.col("found.verdict"))
    known = stored(known.where("verdict in ('allow', 'block')").select(
        F.xxhash64("url").alias("hash"), (F.col("verdict") == "block").cast("double").alias("label"), "suffix", *FEATURES[:-2]), "labelled-urls")
    suffixes = stored(known.groupBy("suffix").agg(F.sum("label").alias("blocked"), F.count("*").alias("n")), "suffixes")
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")).first()
    n, blocked = total.n or 0, total.blocked or 0.0
    out = [F.col("row.*"), "host", "path", F.col("found.rule").alias("rule")]
    if blocked in (0, n):
        return ruled.select(*out, F.coalesce("found.verdict", F.lit("block" if blocked else "allow")).alias("verdict"))

    def with_suffix(df: DataFrame, own: Column) -> DataFrame:
        """Add the share of blocked URLs and the number of labelled ones under the suffix, the row's own label left out."""
        others = F.coalesce("n", F.lit(0)) - own.isNotNull().cast("int")
        return df.join(suffixes, "suffix", "left").withColumns({
            "suffix_blocked": (F.coalesce("blocked", F.lit(0.0)) - F.coalesce(own, F.lit(0.0)) + 10 * blocked / n) / (others + 10),
            "suffix_known": F.log1p(others.cast("double"))})

    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    training = known.where(F.pmod("hash", F.lit(1_000_000)) < max_training_rows * 1_000_000 // n)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(vector.transform(with_suffix(training, F.col("label"))).select("features", "label"))
    judged = model.transform(vector.transform(with_suffix(ruled, F.lit(None).cast("double"))))
    return judged.select(*out, F.coalesce("found.verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"))
