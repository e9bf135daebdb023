"""Secrets in text, by fixed rules and by how random a string looks.

The rules find assignments to secret-like names, cloud access keys and long
hexadecimal strings. For other long strings two character Markov models are
compared, one of random strings and one of ordinary identifiers: a string is
reported when the random model explains it better by a clear margin per
character. Both models are learned from labelled tokens.

Everything is built from Spark's own functions, so no text leaves the JVM.
Span kinds, in the order that breaks ties between equal starts: ``assign``,
``access``, ``hex``, ``random``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")

NAMES = "password|passwd|secret|token|api_?key"
ASSIGN = rf"(?i:({NAMES}))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS = "AKIA[A-Z0-9]+"
HEX = "[0-9a-f]+"
LONG_HEX = "[0-9a-f]{32,}"
"""The runs of HEX that are long enough; greedy runs make the two find the same strings."""
TOKEN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

FIRST, SYMBOLS = ord("+"), ord("z") - ord("+") + 1
"""The models' alphabet: the characters from + to z."""

MARGIN = 1.0
"""Least mean log-likelihood ratio per character pair, in nats, of a reported string."""

SAMPLE = 4000
"""Documents whose tokens train the models, at most."""


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it, in steps that double in reach: n log n work for n values."""

    def widen(state: Column, reach: Column) -> Column:
        joined = F.transform(state, lambda value, i: F.when(i < reach, value).otherwise(combine(F.get(state, i - reach), value)))
        return F.when(reach < F.size(state), joined).otherwise(state)

    return F.aggregate(F.array(*(F.lit(2**i) for i in range(31))), values, widen)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Non-overlapping matches from the left: array of (start, end, value), value being one group of the match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What follows the last match has no partner, so its length and all that comes of it are null.
    ends = running(F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.length(gap) + F.length(match)), lambda a, b: a + b)
    spans = F.zip_with(ends, found, lambda end, match: F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("value")))
    if group:
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        spans = F.zip_with(spans, values, lambda s, value: F.struct(s["start"].alias("start"), s["end"].alias("end"), value.alias("value")))
    return F.filter(spans, lambda s: s["end"].isNotNull())


def _when(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def rule_spans(text: Column) -> dict[str, Column]:
    """Spans of the three rules, each an array of (start, end, value)."""
    assigned = F.filter(matches(text, ASSIGN, 2), lambda s: F.length(s["value"]) >= 8)
    return {
        "assign": _when(text.rlike(f"(?i:{NAMES})"), assigned),
        "access": _when(text.contains("AKIA"), F.filter(matches(text, ACCESS), lambda s: F.length(s["value"]) >= 16)),
        "hex": _when(text.rlike("[0-9a-f]{32}"), matches(text, LONG_HEX)),
    }


def _codes(token: Column) -> Column:
    """Numbers of a token's characters in the models' alphabet."""
    return F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST)


def _pairs(token: Column) -> Column:
    """1-based cells of a token's character pairs in a flattened transition table."""
    codes = _codes(token)
    n = F.length(token)
    return F.zip_with(F.slice(codes, 1, n - 1), F.slice(codes, 2, n - 1), lambda a, b: a * SYMBOLS + b + 1)


def labelled_tokens(documents: DataFrame, size: int = SAMPLE) -> DataFrame:
    """(token, secret): assigned and access-key values as secrets, other words of 8 or more letters as ordinary.

    Tokens come from at most ``size`` documents, picked in hash order.
    """
    ids = documents.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    text = F.coalesce("text", F.lit(""))
    rules = rule_spans(text)
    picked = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    secret = picked.select(F.explode(F.concat(rules["assign"], rules["access"])).alias("span")).select("span.value", F.lit(1).alias("secret"))
    words = F.regexp_extract_all(text, F.lit("(?<![A-Za-z0-9_])[A-Za-z_]{8,}+(?![A-Za-z0-9])"), F.lit(0))
    ordinary = picked.select(F.explode(words).alias("value"), F.lit(0).alias("secret"))
    token = F.regexp_replace("value", "[^+-z]", "")
    return secret.unionByName(ordinary).select(token.alias("token"), "secret").where(F.length("token") > 1)


def fit_ratio(tokens: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of every character transition.

    The result has one entry per pair of the alphabet, whatever the input's
    size. Without samples the random model is uniform over letters and digits.
    """
    import numpy as np

    counted = tokens.select("secret", F.explode(_pairs(F.col("token"))).alias("cell")).groupBy("secret", "cell").count()
    usual = np.array([chr(FIRST + i).isalnum() for i in range(SYMBOLS)], dtype=float)
    counts = {1: np.outer(usual, usual) * 2 + 0.01, 0: np.full((SYMBOLS, SYMBOLS), 0.02)}
    for row in counted.where(F.col("cell").between(1, SYMBOLS * SYMBOLS)).collect():
        counts[row["secret"]].flat[row["cell"] - 1] += row["count"]
    chance = {k: v / v.sum(1, keepdims=True) for k, v in counts.items()}
    return np.log(chance[1] / chance[0]).round(3).ravel().tolist()


def find_secrets(documents: DataFrame, ratio: list[float], margin: float = MARGIN) -> DataFrame:
    """The documents with a column ``secrets``: (start, kind_order, end, kind) of every span of the whole text.

    Spans are in code points, ordered by start, then kind. A string that a
    rule has found is not reported again as random. Rows are kept one to one;
    a null or empty text gives an empty array. An input column of that name
    is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    rules = rule_spans(text)
    table = F.split(F.lit(",".join(map(str, ratio))), ",").cast("array<double>")

    def random_like(span: Column) -> Column:
        total = F.aggregate(_pairs(span["value"]), F.lit(0.0), lambda acc, cell: acc + F.element_at(table, cell))
        return total >= margin * (F.length(span["value"]) - 1)

    def tagged(spans: Column, kind: str) -> Column:
        return F.transform(
            spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_order"), s["end"].alias("end"), F.lit(kind).alias("kind"))
        )

    others = F.filter(_when(text.rlike(TOKEN), matches(text, TOKEN)), random_like)
    spans = [tagged(found, kind) for kind, found in {**rules, "random": others}.items()]
    found = documents.withColumn("secrets", F.array_sort(F.concat(*spans)))
    has_random = F.exists("secrets", lambda s: s["kind"] == "random")
    return found.withColumn("secrets", F.when(has_random, _outside_rules(F.col("secrets"))).otherwise(F.col("secrets")))


def _outside_rules(spans: Column) -> Column:
    """Sorted spans without the random strings that overlap a span of a rule."""

    def is_rule(span: Column) -> Column:
        return span["kind"] != "random"

    reached = running(F.transform(spans, lambda s: F.when(is_rule(s), s["end"]).otherwise(0)), F.greatest)
    ahead = F.reverse(running(F.reverse(F.transform(spans, lambda s: F.when(is_rule(s), s["start"]).otherwise(2**31 - 1))), F.least))
    clear = F.zip_with(spans, reached, lambda s, end: F.when(is_rule(s) | (end <= s["start"]), s))
    clear = F.zip_with(clear, ahead, lambda s, start: F.when(is_rule(s) | (start >= s["end"]), s))
    return F.filter(clear, lambda s: s.isNotNull())


def span_text(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the secrets in every document.

    ``base_sha256`` digests the spans that the fixed rules find; ``spans``
    lists those of the Markov models too.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(documents, fit_ratio(labelled_tokens(documents)))
    spans = F.col("secrets")
    counts = [F.size(_of_kind(spans, kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    base = F.filter(spans, lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(spans).alias("spans"))
