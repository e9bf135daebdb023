"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

A text is cut into units, each a word with the spaces before it, since no
piece reaches over such a border. Within a unit the best-scored pair of
neighbours merges first, the left one on a tie. With dropout, a keyed hash of
the seed, the document, the unit's place in it and the pair's place decides
whether a candidate merge is skipped for good. So every occurrence of a word is
drawn by itself, and the same seed always gives the same segmentation. What is
no piece of the vocabulary is written as bytes, so every text decodes to itself.

Units are merged together, one step of every unit at a time. A segmentation
follows from the unit and the merges that were skipped on the way, so it is
remembered under these together with the merges it made. An occurrence that
skips none of them has this segmentation; one that skips some goes on to the
segmentation without the first of these. Long units and those with many skipped
merges seldom come again and are merged occurrence by occurrence. The longest, such
as text without spaces, are merged alone, through a queue of their candidates.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.words import mix, mix_one, ranges, span_hashes, text_slices
from filmlake.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
SKIPS = 1
"""Skipped merges up to which segmentations are remembered. Like LONG, this changes the time only, not the result."""
LONG = 24
"""Bytes from which a unit is merged by itself at each occurrence, as it hardly ever skips the same merges again."""
QUEUED = 1000
"""Characters from which a unit is merged through a queue: each step then costs the same, however long the unit."""
REMEMBERED = 1_000_000
"""Segmentations a task remembers before it starts anew."""
NONE = np.int32(2**31 - 1)
GONE = -2
"""Stands where a symbol has become part of the one before it."""
Skipped = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Pieces:
    """A merge-type vocabulary as plain tables, small enough to send with every task."""

    symbols: dict[str, int]
    """Numbers of single characters; those below ``size`` are pieces."""
    size: int
    pairs: np.ndarray
    """Sorted pairs (left << 32 | right) that merge."""
    merged: np.ndarray
    rank: np.ndarray
    """Of each number, its place in the merge order; lower merges first."""
    byte_piece: np.ndarray
    content: list[bytes]
    """What each piece decodes to."""

    @staticmethod
    def load(path: str) -> "Pieces":
        """Read a .model file; only its vocabulary is used, texts are not normalised."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        content, byte_piece, number = [b""] * size, np.full(256, -1, np.int32), {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                byte_piece[value], content[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                number[piece], content[i] = i, piece.replace(SPACE, " ").encode()
        if (byte_piece < 0).any():
            raise ValueError("the vocabulary has no byte pieces, so it cannot write every text")
        symbols = {c: number.get(c, size + k) for k, c in enumerate(sorted({c for piece in number for c in piece}))}
        known = number | symbols
        table = {}
        for piece, i in number.items():
            for cut in range(1, len(piece)):
                left, right = known.get(piece[:cut]), known.get(piece[cut:])
                if left is not None and right is not None:
                    table[left << 32 | right] = i
        pairs = np.array(sorted(table), dtype=np.int64)
        scores = np.array([model.get_score(i) for i in range(size)])
        # Pieces of equal score are equally good: the pair further left merges first.
        rank = np.searchsorted(np.sort(-scores), -scores).astype(np.int32)
        return Pieces(symbols, size, pairs, np.array([table[p] for p in pairs.tolist()], np.int32), rank, byte_piece, content)


class Encoder:
    """Encodes units for one task."""

    def __init__(self, pieces: Pieces, dropout: float, seed: int):
        self.pieces, self.seed = pieces, mix(np.array([seed], np.int64).view(np.uint64))
        self.number_of = np.full(0x110000, -1, np.int32)
        for symbol, number in pieces.symbols.items():
            self.number_of[ord(" " if symbol == SPACE else symbol)] = number
        self.limit = np.uint64(min(int(dropout * 2**64), 2**64 - 1))
        self.forget()

    def forget(self) -> None:
        self.known, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.steps, self.n_steps = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.first_step = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, merged number) of neighbouring symbols; NONE where they don't merge."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pieces.pairs, pair), len(self.pieces.pairs) - 1)
        merged = self.pieces.merged[at]
        return np.where(self.pieces.pairs[at] == pair, self.pieces.rank[merged], NONE), merged

    def segment(self, units: list[str], skipped: Skipped | None, keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of all units in a row, how many each unit has, and likewise the merges made.

        ``skipped`` tells for units and merges whether the unit skips the merge; ``keys``
        are what it draws this from, if it does.
        """
        length = np.array([len(u) for u in units])
        points = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
        begins = np.cumsum(length) - length
        order = np.argsort(length, kind="stable")
        parts, begin, queued = [], 0, len(order)
        if skipped is None or keys is not None:
            queued = int(np.searchsorted(length[order], QUEUED))
        while begin < queued:
            shortest = int(length[order[begin]])
            stop = int(np.searchsorted(length[order], max(shortest + 3, shortest * 5 // 4), "right"))
            stop = min(stop, queued, begin + max(1, 2_000_000 // int(length[order[stop - 1]])))
            rows = order[begin:stop]
            parts.append(self.merge_all(points, begins[rows], length[rows], skipped and (lambda r, merges, rows=rows: skipped(rows[r], merges))))
            begin = stop
        for row in order[queued:]:
            unit = points[begins[row] : begins[row] + length[row]]
            parts.append(self.merge_queued(unit, None if keys is None else int(keys[row])))
        ids, n, steps, n_steps = (np.concatenate(x) for x in zip(*parts, strict=True))
        back = np.argsort(order)
        ids = ids[ranges((np.cumsum(n) - n)[back], n[back])]
        return ids, n[back], steps[ranges((np.cumsum(n_steps) - n_steps)[back], n_steps[back])], n_steps[back]

    def merge_all(self, points: np.ndarray, begins: np.ndarray, length: np.ndarray, skipped: Skipped | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Merge units of about equal length, one merge of each at a time."""
        n, width = len(begins), int(length.max())
        inside = np.arange(width + 1) < length[:, None]
        where = np.minimum(begins[:, None] + np.arange(width + 1), len(points) - 1)
        symbol = np.where(inside, self.number_of[points[where]], -1).astype(np.int64)
        place = np.broadcast_to(np.arange(width + 1), symbol.shape)
        following, previous = (place + 1).copy(), (place - 1).copy()
        rank = np.full((n, width + 1), NONE, np.int32)
        merged = np.zeros((n, width + 1), np.int32)
        left = np.ones(symbol.shape, dtype=bool) & inside

        def look(r: np.ndarray, at: np.ndarray) -> None:
            """Look up the pairs that begin at these places."""
            middle = following[r, at]
            has = middle < length[r]
            rank[r[~has], at[~has]] = NONE
            r, at, middle = r[has], at[has], middle[has]
            ranks, merged[r, at] = self.merge(symbol[r, at], symbol[r, middle])
            if skipped:
                fits = np.flatnonzero(ranks < NONE)
                ranks[fits[skipped(r[fits], merge_names(at[fits], middle[fits], following[r[fits], middle[fits]]))]] = NONE
            rank[r, at] = ranks

        look(*np.nonzero(inside))
        active, rows, steps = np.arange(n), [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        while len(active):
            at = rank[active].argmin(1)
            going = rank[active, at] < NONE
            active, at = active[going], at[going]
            gone = following[active, at]
            after = following[active, gone]
            rows.append(active)
            steps.append(merge_names(at, gone, after))
            symbol[active, at] = merged[active, at]
            left[active, gone] = False
            rank[active, gone] = NONE
            following[active, at] = after
            previous[active, after] = at
            before = previous[active, at]
            has = before >= 0
            look(np.concatenate([active, active[has]]), np.concatenate([at, before[has]]))
        made = np.concatenate(rows)
        steps, n_steps = np.concatenate(steps)[np.argsort(made, kind="stable")], np.bincount(made, minlength=n)
        row, at = np.nonzero(left)
        ids, sizes = self.write(symbol[row, at], points[begins[row] + at])
        return ids, np.bincount(row, weights=sizes, minlength=n).astype(np.int64), steps, n_steps

    def merge_queued(self, points: np.ndarray, key: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Merge one long unit; the queue holds rank and place of each candidate, the best and leftmost first."""
        n, limit = len(points), int(self.limit)
        first = self.number_of[points].astype(np.int64)
        ranks, numbers = self.merge(first[:-1], first[1:])
        at = np.arange(n - 1)
        if key is not None:
            ranks = np.where(mix(np.uint64(key) ^ merge_names(at, at + 1, at + 2)) < self.limit, NONE, ranks)
        fits = np.flatnonzero(ranks < NONE)
        queue = np.sort(ranks[fits].astype(np.int64) << 32 | fits).tolist()
        symbol, rank, merged = array("q", first.tobytes()), array("i", np.append(ranks, NONE).astype(np.int32).tobytes()), array("i", np.append(numbers, 0).astype(np.int32).tobytes())
        following, previous = array("q", range(1, n + 1)), array("q", range(-1, n))
        made = array("q")
        while queue:
            best = heapq.heappop(queue)
            at = best & 0xFFFFFFFF
            if rank[at] != best >> 32:
                continue
            gone = following[at]
            after = following[gone]
            made.extend((at, gone, after))
            symbol[at], symbol[gone], rank[gone] = merged[at], GONE, NONE
            following[at], previous[after] = after, at
            for start in (at, previous[at]):
                if start < 0:
                    continue
                middle = following[start]
                found = self.table.get(symbol[start] << 32 | symbol[middle]) if middle < n else None
                if found and key is not None and mix_one(key ^ merge_name(start, middle, following[middle])) < limit:
                    found = None
                rank[start], merged[start] = found or (NONE, 0)
                if found:
                    heapq.heappush(queue, found[0] << 32 | start)
        steps = np.frombuffer(made, np.int64).reshape(-1, 3)
        left = np.frombuffer(symbol, np.int64)
        ids, sizes = self.write(left[left != GONE], points[left != GONE])
        return ids, np.array([sizes.sum()]), merge_names(*steps.T), np.array([len(steps)])

    @cached_property
    def table(self) -> dict[int, tuple[int, int]]:
        """(rank, merged number) of every pair that merges."""
        merged = self.pieces.merged
        return dict(zip(self.pieces.pairs.tolist(), zip(self.pieces.rank[merged].tolist(), merged.tolist(), strict=True), strict=True))

    def write(self, ids: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of symbols, and how many each takes; a character that is no piece becomes its bytes."""
        sizes = np.ones(len(ids), np.int64)
        unknown = (ids < 0) | (ids >= self.pieces.size)
        if not unknown.any():
            return ids.astype(np.int32), sizes
        as_bytes = [self.pieces.byte_piece[list(chr(x).encode())] for x in points[unknown]]
        sizes[unknown] = [len(x) for x in as_bytes]
        out = np.repeat(ids, sizes)
        out[np.repeat(unknown, sizes)] = np.concatenate(as_bytes)
        return out.astype(np.int32), sizes

    def learn(self, names: np.ndarray, units: list[str], skips: np.ndarray) -> None:
        """Segment units that skip just these merges, and remember the result."""
        skipped = (lambda r, merges: (skips[r] == merges[:, None]).any(1)) if skips.any() else None
        ids, lengths, steps, n_steps = self.segment(units, skipped)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.first_step = np.concatenate([self.first_step, len(self.steps) + np.cumsum(n_steps) - n_steps])
        self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        self.steps, self.n_steps = np.concatenate([self.steps, steps]), np.concatenate([self.n_steps, n_steps])
        known = np.concatenate([self.known, names])
        order = np.argsort(known, kind="stable")
        self.known, self.entry = known[order], np.concatenate([self.entry, np.arange(len(self.entry), len(known))])[order]

    def first_skipped(self, entry: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The first merge of these segmentations that an occurrence skips, or 0."""
        found = np.zeros(len(entry), np.uint64)
        step = self.first_step[entry]
        end = step + self.n_steps[entry]
        going = np.flatnonzero(step < end)
        step, end, keys = step[going], end[going], keys[going]
        while len(going):
            merges = self.steps[step]
            skip = mix(keys ^ merges) < self.limit
            found[going[skip]] = merges[skip]
            step += 1
            on = ~skip & (step < end)
            going, step, end, keys = going[on], step[on], end[on], keys[on]
        return found

    def encode(self, ids: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(piece ids, offsets) of many texts; the documents' ids are part of what dropout is drawn from."""
        texts = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts.cast(pa.large_string()).fill_null(""), pa.scalar("", pa.large_string()))
        documents = mix(ids.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64) ^ self.seed)
        found, counts = [], []
        for row, data, offsets in text_slices(texts):
            starts, ends = unit_borders(data, offsets)
            text = np.searchsorted(offsets, starts, "right") - 1
            # The text's hash tells documents without an id apart.
            document = mix(documents[row : row + len(offsets) - 1] ^ span_hashes(data, offsets[:-1], offsets[1:]))
            keys = mix(document[text] + (starts - offsets[text]).astype(np.uint64))
            pool, begins, lengths = self.segmentations(data, starts, ends, keys)
            lengths = np.where(np.diff(offsets)[text] > 1, lengths, 0)
            found.append(pool[ranges(begins, lengths)])
            counts.append(np.bincount(text, weights=lengths, minlength=len(offsets) - 1).astype(np.int64))
        return np.concatenate(found or [np.zeros(0, np.int32)]), np.concatenate([[0], np.cumsum(np.concatenate(counts or [np.zeros(0, np.int64)]))])

    def segmentations(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(piece ids, begins, lengths): where each unit's pieces stand among the ids; ``keys`` decide what it skips."""
        if len(self.known) > REMEMBERED:
            self.forget()
        whole = data.tobytes()
        alone = (ends - starts >= LONG) & (self.limit > 0)
        entry = np.zeros(len(starts), np.int64)
        left = np.flatnonzero(~alone)
        names, skips = span_hashes(data, starts[left], ends[left]), np.zeros((len(left), SKIPS), np.uint64)
        for depth in range(SKIPS + 1):
            distinct, first, inverse = np.unique(names, return_index=True, return_inverse=True)
            at = np.searchsorted(self.known, distinct)
            old = np.append(self.known, np.uint64(0))[at] == distinct
            old &= at < len(self.known)
            entries = np.empty(len(distinct), np.int64)
            entries[old] = self.entry[at[old]]
            if not old.all():
                new = first[~old]
                entries[~old] = np.arange(len(self.entry), len(self.entry) + len(new))
                self.learn(names[new], [whole[starts[i] : ends[i]].decode() for i in left[new]], skips[new])
            entry[left] = entries[inverse]
            if not self.limit:
                break
            merges = self.first_skipped(entry[left], keys[left])
            more = merges > 0
            left, names, skips, merges = left[more], names[more], skips[more], merges[more]
            if depth < SKIPS:
                names, skips[:, depth] = mix(names ^ merges), merges
            else:
                alone[left] = True
        if not alone.any():
            return self.ids, self.starts[entry], self.lengths[entry]
        rows = np.flatnonzero(alone)
        ids, n, _, _ = self.segment([whole[starts[i] : ends[i]].decode() for i in rows], lambda r, merges: mix(keys[rows[r]] ^ merges) < self.limit, keys[rows])
        known = np.where(alone, 0, entry)
        begins, lengths = (x[known] if len(x) else np.zeros(len(known), np.int64) for x in (self.starts, self.lengths))
        begins[rows], lengths[rows] = len(self.ids) + np.cumsum(n) - n, n
        return np.concatenate([self.ids, ids]), begins, lengths


def merge_names(start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A number for the merge of two neighbours, by where in the unit they stand."""
    start, middle, end = (x.astype(np.uint64) for x in (start, middle, end))
    return mix(start << np.uint64(42) ^ middle << np.uint64(21) ^ end)


def merge_name(start: int, middle: int, end: int) -> int:
    """``merge_names`` of a single merge."""
    return mix_one((start << 42 ^ middle << 21 ^ end) & 0xFFFFFFFFFFFFFFFF)


def unit_borders(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where units begin and end: at each text, at a line feed, and at a space after anything else."""
    new = np.zeros(len(data) + 1, dtype=bool)
    space, line = data == 32, data == 10
    new[1:-1] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    new[offsets] = True
    starts = np.flatnonzero(new[:-1])
    return starts, np.append(starts[1:], len(data))


def decode(content: list[bytes], ids: list[int]) -> str:
    """The text that piece ids stand for."""
    return b"".join([content[i] for i in ids])[1:].decode()


def encode_texts(documents: DataFrame, pieces: Pieces, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """(doc_id, pieces, lossless): piece ids of every whole text, and whether they decode to it.

    ``dropout`` is the share of candidate merges that are skipped, drawn anew for
    every occurrence of a word; with 0 the segmentation is the model's own. An empty text has no pieces and a null
    text gives null. Rows are kept one to one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces, dropout, seed)
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                ids, offsets = encoder.encode(batch.column(0), batch.column(1))
                same = []
                for text, start, end in zip(batch.column(1).to_pylist(), offsets[:-1], offsets[1:], strict=True):
                    same.append(None if text is None else decode(pieces.content, ids[start:end].tolist()) == text)
                missing = pa.array(np.append(batch.column(1).is_null().to_numpy(zero_copy_only=False), False))
                places = pc.if_else(missing, pa.scalar(None, pa.int32()), pa.array(offsets.astype(np.int32)))
                lists = pa.ListArray.from_arrays(places, pa.array(ids))
                yield pa.record_batch({"doc_id": batch.column(0), "pieces": lists, "lossless": pa.array(same, pa.bool_())})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, pieces array<int>, lossless boolean")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, root: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Every document as piece ids, with merge-dropout."""
    return encode_texts(read_table(spark, root, "documents"), Pieces.load(default_model()), dropout, seed)
