"""Removes long byte strings that already occurred earlier in the corpus.

Strings are compared through samples that their content chooses, so a repeated
string is sampled at the same places wherever it stands. No suffixes are
sorted: a suffix array by a difference cover samples two of three positions,
this method about three of a hundred.

1. Every string of LENGTH bytes is represented by its KEY-byte part with the
   smallest hash. These parts are the samples (about 3 in 100 positions).
2. Samples are named by their bytes. Names that occur once are done: nothing
   around them repeats.
3. Samples of one name whose whole surroundings are equal settle all the
   strings they represent at once.
4. Where surroundings differ, the strings themselves are compared by hash.

A phrase can stand in most documents, so no step gathers all samples of a name.
Each slice of text first settles what repeats within it and passes on one sample
of a kind; strings are then dealt by their own hash, as only equal ones must meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.near_duplicates import runs
from filmlake.llm.words import mix, span_hashes, text_slices
from filmlake.session import scratch_path
from filmlake.sources.tables import read_table

LENGTH = 100
KEY = 32
ALONE, AGAIN, OPEN, MARK = range(4)
_PLACE = np.uint64((1 << 28) - 1)
_STRETCH = 1 << 27
"""Bytes sampled at once; places within them fit the bits that a hash leaves free."""


def sampled(data: np.ndarray, offsets: np.ndarray, stretch: int = _STRETCH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sample, first, last): sampled places and the starts of the strings that each represents.

    A very long text is sampled stretch by stretch; each reaches over the next
    by one string less a byte, so every string lies whole in one of them.
    """
    found = [
        [places + at for places in _sampled(data[at : at + stretch + LENGTH - 1], np.clip(offsets - at, 0, min(stretch + LENGTH - 1, len(data) - at)))]
        for at in range(0, max(1, len(data)), stretch)
    ]
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _sampled(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    reach = LENGTH - KEY + 1
    every = np.arange(len(data) - KEY + 1)
    order = span_hashes(data, every, every + KEY) & ~_PLACE | every.astype(np.uint64)
    padded = np.full(-(-len(order) // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(order)] = order
    blocks = padded.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[reach - 1 : reach - 1 + n])
    inside = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(inside, offsets[1:-1], 1)
    text = np.cumsum(inside)
    whole = np.flatnonzero(text[:n] == text[LENGTH - 1 : LENGTH - 1 + n])
    if not len(whole):
        return (np.zeros(0, np.int64),) * 3
    place = (least[whole] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.append(True, (np.diff(place) != 0) | (np.diff(whole) != 1)))
    return place[new], whole[new], whole[np.append(new[1:], len(whole)) - 1]


def samples(documents: DataFrame) -> DataFrame:
    """(deal, around, doc_id, first, kind, name): every sample with a hash of its surroundings.

    ``kind`` holds the sample's state and how many more strings it represents;
    ``name`` is null where ``deal`` is the name. Samples that are ALONE with their name in a slice of text are dealt by name.
    A name with several surroundings there sends one MARK instead; its samples
    are OPEN, or AGAIN if an earlier one is equal, and are dealt evenly.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for row, data, offsets in text_slices(batch.column(1)):
                place, first, last = sampled(data, offsets)
                if not len(place):
                    continue
                text = np.searchsorted(offsets, first, "right") - 1
                shape = ((place - first) << 16 | (last - first)).astype(np.uint64)
                around = mix(span_hashes(data, first, last + LENGTH) ^ mix(shape))
                name = span_hashes(data, place, place + KEY)
                ids, begin = doc_ids[row + text], offsets[text]
                order = np.lexsort((first, ids, around, name))
                name, around, ids, first, more = (x[order] for x in (name, around, ids, first - begin, last - first))
                new = np.append(True, np.diff(name) != 0)
                again = np.append(False, (np.diff(name) == 0) & (np.diff(around) == 0))
                group = np.cumsum(new) - 1
                several = np.bincount(group, weights=~again) > 1
                state = np.where(again, AGAIN, np.where(several[group], OPEN, ALONE))
                deal = np.where(state == ALONE, name, mix(name ^ mix(ids.view(np.uint64) + mix(first))))
                mark = np.flatnonzero(new & several[group])
                take = np.append(np.arange(len(name)), mark)
                state, deal = np.append(state, np.full(len(mark), MARK)), np.append(deal, name[mark])
                named = (state == ALONE) | (state == MARK)
                yield pa.record_batch({
                    "deal": deal.view(np.int64), "around": around[take].view(np.int64), "doc_id": ids[take], "first": first[take],
                    "kind": (more[take] * 4 + state).astype(np.int16), "name": pa.array(name[take].view(np.int64), mask=named),
                })

    schema = "deal long, around long, doc_id long, first long, kind short, name long"
    return documents.select("doc_id", "text").mapInArrow(rows, schema)


def settled(found: DataFrame) -> DataFrame:
    """(doc_id, start, end, name): repeats that whole surroundings settle, and with a name what is left to compare."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edge in runs(batches, 1):
            size = np.diff(edge)
            part = table.filter(pa.array(np.repeat(size > 1, size) | (table.column(4).to_numpy() % 4 != ALONE)))
            if not part.num_rows:
                continue
            around, ids, first, kind = (part.column(i).to_numpy() for i in range(1, 5))
            name = pc.coalesce(part.column(5), part.column(0)).to_numpy()
            last, state = first + kind // 4, kind % 4
            order = np.lexsort((first, ids, around, state, name))
            alone = state[order] == ALONE
            repeat = state == AGAIN
            repeat[order[1:]] |= (np.diff(name[order]) == 0) & (np.diff(around[order]) == 0) & alone[1:] & alone[:-1]
            at = np.unique(name, return_inverse=True)[1]
            mixed = (np.bincount(at, weights=~repeat & ((state == ALONE) | (state == MARK))) > 1)[at] | (state == OPEN)
            keep = (repeat | mixed) & (state != MARK)
            yield pa.record_batch({
                "doc_id": ids[keep], "start": first[keep], "end": last[keep] + LENGTH, "name": pa.array(name[keep], mask=repeat[keep]),
            })

    dealt = found.repartition("deal").sortWithinPartitions("deal")
    return dealt.mapInArrow(rows, "doc_id long, start long, end long, name long")


def compared(documents: DataFrame, left: DataFrame) -> DataFrame:
    """(doc_id, start, end): strings around samples of one name that occurred earlier."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Strings by hash; of equal ones in a slice the first, and the others as spans that are known to repeat.

        Those spans have a negative length. With 31 bits of its sample's name a string is told apart by 95 bits.
        """
        for batch in batches:
            doc_ids, parts = batch.column(0).to_numpy(), batch.column(2)
            owner, (name, first, end) = pc.list_parent_indices(parts).to_numpy(), (x.to_numpy() for x in parts.flatten().flatten())
            for row, data, offsets in text_slices(batch.column(1)):
                own = slice(*np.searchsorted(owner, (row, row + len(offsets) - 1)))
                count = end[own] - first[own] - LENGTH + 1
                part = np.repeat(np.arange(len(count)), count)
                start = first[own][part] + np.arange(len(part)) - np.repeat(np.cumsum(count) - count, count)
                text = owner[own][part] - row
                at, ids = offsets[text] + start, doc_ids[row + text]
                value = span_hashes(data, at, at + LENGTH)
                order = np.lexsort((start, ids, value))
                again = np.zeros(len(order), dtype=bool)
                again[order[1:]] = np.diff(value[order]) == 0
                known = np.flatnonzero(again)
                new = np.append(True, (np.diff(known) != 1) | (np.diff(part[known]) != 0))[: len(known)]
                begin, stop = known[new], known[np.append(new[1:], True)[: len(known)]]
                once = np.flatnonzero(~again)
                take = np.append(once, begin)
                deal = np.append(value[once], mix(value[begin] ^ mix(ids[begin].view(np.uint64) + mix(start[begin]))))
                length = np.append(np.full(len(once), LENGTH), start[begin] - start[stop] - LENGTH)
                short = (name[own][part[take]] & 0x7FFFFFFF).astype(np.int32)
                yield pa.record_batch({"value": deal.view(np.int64), "name": short, "doc_id": ids[take], "start": start[take], "length": length})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in runs(batches, 1):
            value, name, ids, start, length = (table.column(i).to_numpy() for i in range(5))
            again, end = length < 0, start + np.abs(length)
            order = np.lexsort((start, ids, again, name, value))
            repeat = again.copy()
            repeat[order[1:]] |= (np.diff(value[order]) == 0) & (np.diff(name[order]) == 0)
            yield pa.record_batch({"doc_id": ids[repeat], "start": start[repeat], "end": end[repeat]})

    grouped = left.groupBy("doc_id").agg(F.collect_list(F.struct("name", "start", "end")).alias("parts"))
    pieces = documents.select("doc_id", "text").join(grouped, "doc_id").select("doc_id", "text", "parts")
    hashed = pieces.mapInArrow(strings, "value long, name int, doc_id long, start long, length long")
    return hashed.repartition("value").sortWithinPartitions("value").mapInArrow(compare, "doc_id long, start long, end long")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept): what is left of each text without repeated strings.

    A byte goes if it lies in a string of LENGTH bytes that also starts
    earlier: in a document with a smaller id, or earlier in the same one.
    Strings are judged on the input and never reach over a document's end.
    ``removed`` holds the (start, end) of the maximal runs taken out, in
    bytes; ``kept`` is binary, as a run may end inside a character. A null
    text is empty. Of rows that share an id one is used; rows without an id
    are neither compared nor cut.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named = rows.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").limit(1).count():
        named = named.dropDuplicates(["doc_id"])
    place = scratch_path(spark, "repeats")
    settled(samples(named)).write.parquet(place)
    first = spark.read.parquet(place)
    covers = first.where("name is null").select("doc_id", "start", "end").unionByName(compared(named, first.where("name is not null")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, starts, ends in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                data, spans, left, at = text.encode(), [], [], 0
                for start, end in sorted(zip(starts or [], ends or [], strict=True)):
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"start": start, "end": end})
                for span in spans:
                    left.append(data[at : span["start"]])
                    at = span["end"]
                sizes.append(len(data))
                removed.append(spans)
                kept.append(b"".join(left) + data[at:])
            span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_bytes": pa.array(sizes, pa.int64()), "removed": pa.array(removed, span_type), "kept": pa.array(kept, pa.binary()),
            })

    spans = covers.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = named.join(spans, "doc_id", "left").unionByName(rows.where("doc_id is null"), allowMissingColumns=True)
    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return joined.select("doc_id", "text", "spans.start", "spans.end").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of what is kept."""
    cleaned = remove_repeats(read_table(spark, root, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cleaned.select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
