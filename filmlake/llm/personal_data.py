"""Personal data in text, found by expanding anchors.

An Aho-Corasick automaton walks each text once and stops at anchors: the
at-sign, a plus sign, digits, URL schemes and identifier cues such as "IBAN".
At each anchor a local parser reads just the characters around it, fixes the
span's boundaries and validates it. Nothing else of the text is parsed.

Kinds of span, in the order that breaks ties between equal starts:

* ``email``: local part, at-sign, a domain of two or more labels
* ``ip``: four dotted numbers of at most 255
* ``card``: 12 to 19 digits, single spaces or dashes between them, passing Luhn
* ``phone``: a plus sign and 9 to 15 digits with usual punctuation
* ``url``: an http, https or ftp address that carries a user name before its host
* ``account``: an identifier of 6 or more characters, half of them digits, after a cue

Within a kind spans never overlap and are found from the left; a span that
fails validation is dropped and the search goes on after it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "url", "account")
"""Span kinds in tie-breaking order."""

BASE_KINDS = KINDS[:4]

ACCOUNT_CUES = ("iban", "ssn", "passport", "account no", "account number", "customer id", "tax id")
"""Words that announce an identifier; they are found in lower, upper and title case."""

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[A-Za-z0-9._~%+-]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+(?::[0-9]+)?[^\s\"'<>]*")
_ACCOUNT = re.compile(r"[ :#.=]{1,3}([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5,33})(?![A-Za-z0-9])")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _automaton() -> ahocorasick.Automaton:
    anchors = {"@": "at", "+": "plus", **{d: "digit" for d in "0123456789"}}
    anchors |= {f"{scheme}://": "scheme" for scheme in ("http", "https", "ftp", "HTTP", "HTTPS", "FTP")}
    anchors |= {form: "cue" for cue in ACCOUNT_CUES for form in (cue, cue.upper(), cue.title(), cue.capitalize())}
    automaton = ahocorasick.Automaton()
    for text, kind in anchors.items():
        automaton.add_word(text, (kind, len(text)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _octet(part: str) -> bool:
    value = part.lstrip("0")
    return len(value) <= 3 and int(value or 0) <= 255


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of one text in code points, ordered by start, then kind."""
    found = []
    done = dict.fromkeys(KINDS, 0)
    for last, (anchor, length) in automaton.iter(text):
        start = last - length + 1
        if anchor == "digit":
            if start >= done["card"]:
                if match := _CARD.match(text, start):
                    done["card"] = match.end()
                    number = _digits(match.group()) if match.end() - start <= 40 else ""
                    if 12 <= len(number) <= 19 and luhn(number):
                        found.append(("card", start, match.end()))
                else:
                    done["card"] = start + 1
            if start >= done["ip"]:
                if match := _IP.match(text, start):
                    done["ip"] = match.end()
                    if all(map(_octet, match.group().split("."))):
                        found.append(("ip", start, match.end()))
                else:
                    done["ip"] = _DIGITS.match(text, start).end()
        elif anchor == "at":
            if match := _DOMAIN.match(text, start):
                first = start
                while first > done["email"] and text[first - 1] in _LOCAL:
                    first -= 1
                if first < start:
                    done["email"] = match.end()
                    found.append(("email", first, match.end()))
        elif anchor == "plus":
            if start >= done["phone"] and (match := _PHONE.match(text, start)):
                done["phone"] = match.end()
                if 9 <= len(_digits(match.group())) <= 15:
                    found.append(("phone", start, match.end()))
        elif anchor == "scheme":
            if start >= done["url"] and (match := _URL.match(text, last + 1)):
                done["url"] = match.end()
                found.append(("url", start, match.end()))
        elif start >= done["account"] and not (start and text[start - 1].isalnum()):
            if match := _ACCOUNT.match(text, last + 1):
                done["account"] = match.end()
                value = match.group(1)
                if 2 * len(_digits(value)) >= sum(map(str.isalnum, value)):
                    found.append(("account", match.start(1), match.end()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with a column ``personal_data``: every span of their whole text.

    Rows are kept one to one, repeated ones too. A null or empty text gives
    an empty array. An input column of that name is replaced.
    """

    @F.pandas_udf("string")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton()
        for texts in batches:
            yield pd.Series([",".join(f"{k}:{a}:{b}" for k, a, b in find_spans(x, automaton)) if x else "" for x in texts], dtype=object)

    parts = F.filter(F.split(spans(F.coalesce("text", F.lit(""))), ","), lambda x: x != "")
    as_struct = F.transform(
        parts,
        lambda x: F.struct(
            F.split_part(x, F.lit(":"), F.lit(1)).alias("kind"),
            F.split_part(x, F.lit(":"), F.lit(2)).cast("int").alias("start"),
            F.split_part(x, F.lit(":"), F.lit(3)).cast("int").alias("end"),
        ),
    )
    return documents.withColumn("personal_data", as_struct)


def redact(documents: DataFrame) -> DataFrame:
    """The documents with each piece of personal data in ``text`` replaced by its kind in brackets.

    Spans that overlap are replaced together, under the kind of the first. A
    null text stays null. Other columns, also one named like a span kind,
    pass through unchanged.
    """

    @F.pandas_udf("string")
    def cleaned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton()
        for texts in batches:
            yield pd.Series([None if x is None else _without(x, find_spans(x, automaton)) for x in texts], dtype=object)

    return documents.withColumn("text", cleaned("text"))


def _without(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def span_text(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the personal data in every document.

    ``base_sha256`` digests the spans of the four base kinds, so two runs can
    be compared without their text; ``spans`` lists all kinds.
    """
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    counts = [count_kind(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(spans).alias("spans"))
