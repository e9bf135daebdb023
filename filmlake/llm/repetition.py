"""Quality rules on repetition, read off a suffix array of each text's words.

The suffixes of a text, sorted, put repeated runs of words next to each other:
the words that two neighbours share (their longest common prefix) are an
interval's repeat, and the larger of a suffix's two shared lengths is the
longest run beginning there that stands in the text a second time. The union of
these runs is what the text repeats. The suffixes of many texts are sorted at
once by prefix doubling, each text's apart from the others'.

A text fails if it has too few words, if runs of five or more words that it
repeats cover too many of its words, or if one repeated run alone takes up too
much of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.words import span_hashes, text_slices, word_spans
from filmlake.sources.tables import read_table

LEAST_WORDS = 10
SHORTEST_REPEAT = 5
"""Words of the shortest run that counts as a repeat."""

REPEATED_PERCENT = 20
"""A text fails if repeats cover more than this share of its words, or of the characters in them."""

LONGEST_PERCENT = 10
"""A text fails if its longest repeated run has more than this share of its words."""

SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeat_chars", "longest_repeat")

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_LEADS = (np.arange(256) & 0xC0) != 0x80
"""Bytes that begin a character."""


def sorted_suffixes(units: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... units, until no two are equal.

    ``units`` holds the units of several texts and ``first`` where each begins,
    with the total at the end. Suffixes of an earlier text rank first, and a
    suffix ends with its text. Only suffixes that still tie are sorted again.
    """
    n = len(units)
    sizes = np.diff(first)
    stop = np.repeat(first[1:], sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((units, owner))
    fresh = np.ones(n, dtype=bool)
    fresh[1:] = (units[order][1:] != units[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    ranks, width = [rank], 1
    while True:
        tied = np.flatnonzero((np.bincount(rank, minlength=n) > 1)[rank])
        if not len(tied):
            return ranks
        after = tied + width
        inside = after < stop[tied]
        second = np.zeros(len(tied), dtype=np.int64)
        second[inside] = rank[after[inside]] + 1
        order = np.lexsort((second, rank[tied]))
        group, second, tied = rank[tied][order], second[order], tied[order]
        place = np.arange(len(tied))
        new_group = np.ones(len(tied), dtype=bool)
        new_group[1:] = group[1:] != group[:-1]
        new_part = new_group.copy()
        new_part[1:] |= second[1:] != second[:-1]
        begin = np.maximum.accumulate(np.where(new_group, place, 0))
        part = np.maximum.accumulate(np.where(new_part, place, 0))
        rank = rank.copy()
        rank[tied] = group + part - begin
        ranks.append(rank)
        width *= 2


def repeat_lengths(units: np.ndarray, first: np.ndarray, shortest: int = 1) -> np.ndarray:
    """For each unit, how long the longest run is that begins there and occurs in its text again.

    Runs shorter than ``shortest`` count as 0. Occurrences may overlap.
    """
    n = len(units)
    lengths = np.zeros(n, dtype=np.int64)
    if n < 2:
        return lengths
    ranks = sorted_suffixes(units, first)
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[ranks[-1]] = np.arange(n)
    left, right = suffixes[:-1], suffixes[1:]
    # Neighbours that differ within a power of two below the shortest repeat need no closer look.
    level = min(shortest.bit_length() - 1, len(ranks) - 1)
    close = ranks[level][left] == ranks[level][right]
    left, right = left[close], right[close]
    shared = np.zeros(len(left), dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = left + shared, right + shared
        open_ = np.maximum(a, b) < n
        same = np.zeros(len(left), dtype=bool)
        same[open_] = ranks[level][a[open_]] == ranks[level][b[open_]]
        shared[same] += 1 << level
    shared[shared < shortest] = 0
    np.maximum.at(lengths, left, shared)
    np.maximum.at(lengths, right, shared)
    return lengths


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    texts = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    owner = np.concatenate([np.arange(texts), np.searchsorted(offsets, breaks, "right") - 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    ends = offsets[owner + 1]
    same_text = owner[1:] == owner[:-1]
    ends[:-1][same_text] = starts[1:][same_text] - 1
    worded = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    starts, ends, owner = starts[worded], ends[worded], owner[worded]
    hashes = span_hashes(data, starts, ends)
    order = np.lexsort((hashes, owner))
    again = np.zeros(len(order), dtype=bool)
    again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    return np.bincount(owner[order][again], minlength=texts)


def measure(texts: pa.Array) -> Iterator[dict[str, np.ndarray]]:
    """The measures of consecutive texts, a few megabytes of text at once."""
    for _, data, offsets in text_slices(texts):
        starts, ends = word_spans(data, offsets)
        first = np.searchsorted(starts, offsets)
        leads = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(_LEADS[data], out=leads[1:])
        chars = leads[ends] - leads[starts]
        lengths = repeat_lengths(span_hashes(data, starts, ends), first, SHORTEST_REPEAT)
        edges = np.zeros(len(starts) + 1, dtype=np.int64)
        begins = np.flatnonzero(lengths)
        np.add.at(edges, begins, 1)
        np.add.at(edges, begins + lengths[begins], -1)
        covered = np.cumsum(edges[:-1]) > 0
        longest = np.zeros(len(first) - 1, dtype=np.int64)
        np.maximum.at(longest, np.searchsorted(first, begins, "right") - 1, lengths[begins])
        yield {
            "n_words": np.diff(first),
            "word_chars": _per_text(chars, first),
            "n_symbols": _per_text(_IS_SYMBOL[data], offsets),
            "n_dup_lines": _repeated_lines(data, offsets, starts),
            "n_repeat_words": _per_text(covered, first),
            "repeat_chars": _per_text(chars * covered, first),
            "longest_repeat": longest,
        }


def measure_repetition(documents: DataFrame) -> DataFrame:
    """The documents with a column ``repetition``: word, symbol, line and repeat counts of each whole text.

    Rows are kept one to one. A null or empty text has zeros throughout. An
    input column of that name is replaced. Its fields: n_words; word_chars,
    characters in words; n_symbols, characters of ``SYMBOLS``; n_dup_lines,
    lines with a word that equal an earlier one; n_repeat_words and
    repeat_chars, the words in repeated runs and their characters;
    longest_repeat, the words of the longest such run.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measured(texts: pa.Array) -> pa.Array:
        parts = list(measure(texts))
        fields = [pa.array(np.concatenate([part[name] for part in parts]) if parts else [], pa.int64()) for name in MEASURES]
        return pa.StructArray.from_arrays(fields, names=list(MEASURES))

    return documents.withColumn("repetition", measured("text"))


def judge_repetition(documents: DataFrame) -> DataFrame:
    """The measured documents with the columns ``base_failed`` and ``kept``.

    ``base_failed`` tells that a text has too few words or that repeats cover
    too many of them; ``kept``, that it passes every rule. Shares are compared
    as whole numbers, so a text on a limit passes.
    """
    m = F.col("repetition")
    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > REPEATED_PERCENT * m["n_words"])
    covered = 100 * m["repeat_chars"] > REPEATED_PERCENT * m["word_chars"]
    longest = 100 * m["longest_repeat"] > LONGEST_PERCENT * m["n_words"]
    return measure_repetition(documents).withColumns({"base_failed": failed, "kept": ~(failed | covered | longest)})


def keep_varied(documents: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns only."""
    return judge_repetition(documents.select(F.struct("*").alias("document"), "text")).where("kept").select("document.*")


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """The measures and the verdict of every document."""
    judged = judge_repetition(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "repetition.*", "base_failed", "kept")
