"""Hashes of words and word shingles, computed for many texts at once.

Texts stay in Arrow's own buffers. A word's hash is a polynomial over its
bytes, read off running sums, so no Python object is made per word. Words are
runs of anything but ASCII white space; A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE = 2 << 20
"""Bytes of text hashed at once; a longer text is hashed alone."""

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WHITE = np.isin(np.arange(256), [32, *range(9, 14)])


_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that near inputs give unrelated outputs."""
    x = values.astype(np.uint64)
    for shift, factor in _ROUNDS:
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def mix_one(x: int) -> int:
    """``mix`` of a single number, without the cost of an array."""
    for shift, factor in _ROUNDS:
        x = (x ^ (x >> shift)) * factor & 0xFFFFFFFFFFFFFFFF
    return x ^ (x >> 31)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of these spans, one span after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE = _EXACT[_LOWER]
_PLACE = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)
"""Odd factors that tell a shingle's places apart."""

_powers = [np.ones(1, dtype=np.uint64)] * 2


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, SLICE + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows with about SLICE bytes; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, byte_values: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the byte spans [start, end); by default equal only for equal bytes."""
    power, inverse = _powers_to(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_EXACT if byte_values is None else byte_values)[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; a text's end always ends a word."""
    n = len(data)
    letter = ~_WHITE[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    before = cut[:n].copy()
    before[1:] |= ~letter[:-1]
    after = cut[1:].copy()
    after[:-1] |= ~letter[1:]
    return np.flatnonzero(letter & before), np.flatnonzero(letter & after) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (with the total at the end)."""
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends, _BYTE), np.searchsorted(starts, offsets)


def word_runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words."""
    full = max(0, len(words) - width + 1)
    runs = np.zeros(full, dtype=np.uint64)
    for place in range(width):
        runs += words[place : place + full] * _PLACE[place]
    return mix(runs + np.uint64(width))


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    for _, data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets)
        runs = word_runs(words, width)
        for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if end - begin >= width:
                yield np.unique(runs[begin : end - width + 1])
            elif end > begin:
                short = (words[begin:end] * _PLACE[: end - begin]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(end - begin)]))
            else:
                yield runs[:0]
