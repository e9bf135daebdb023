"""Similarity join of documents on word shingles, through an index of count vectors.

Two documents link when their sets of 5-word shingles have a Jaccard
similarity of 0.8 or more. The join is exact and never compares all pairs:

1. Documents with equal sets collapse to one representative.
2. Every shingle is hashed into one of 64 groups; a document's group counts
   are a point. The overlap of two documents is at most the sum of the
   smaller counts per group, so points bound it. Long documents are counted
   in 512 groups as well, which sharpens the bound for them.
3. A document's rarest shingles (a fifth of them and one more) decide where
   its point goes: similar documents share at least one of these. Points that
   meet are indexed in an R-tree whose boxes carry the same bound, which finds
   the possible partners.
4. Documents tied together by possible links form families. A family's texts
   meet once, and true links are verified on the full shingle sets.

Within a group each document is tied only to the first one of its part, so
thousands of near copies give thousands of links, not millions. Groups too large for
one task are dealt out in pairs of pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.words import mix, shingle_sets
from filmlake.operators.components import component_labels
from filmlake.session import scratch_path
from filmlake.sources.tables import read_table

GROUPS = 64
FINE_GROUPS = 512
LONG = 800
"""Sets of this size or more also carry FINE_GROUPS counts, as 64 large counts all look alike."""
PIECE = 4096
"""Documents of one group that meet others in one task, at most."""
SMALL = 24
"""Groups up to this size are compared directly, without building a tree."""
LEAF = 64
COMMON_SHARE = 0.001
"""Shingles in more than this share of a batch of documents count as common and go last."""


def similar(overlap: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Whether sets of n and m members with this overlap have a Jaccard similarity of 0.8 or more."""
    return 9 * overlap >= 4 * (n + m)


def common_shingles(documents: DataFrame) -> np.ndarray:
    """Sorted hashes of shingles that many documents share.

    They only order a document's shingles, so the join's result does not
    depend on them. There are at most 1 / COMMON_SHARE times as many as the
    mean document has shingles, however large the input is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0)))
            found, n = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64), np.zeros(0, int))
            many = n >= max(8, COMMON_SHARE * len(sets))
            yield pa.record_batch({"shingle": found[many].view(np.int64)})

    found = documents.select("text").mapInArrow(count, "shingle long").distinct().toPandas()
    return np.sort(found.shingle.to_numpy(dtype=np.int64).view(np.uint64))


def group_counts(members: np.ndarray, groups: int, kind: type) -> bytes:
    """How many members fall into each group, by their hashes' leading bits.

    If a count is too large to store, all are set to the largest value, which
    says that the counts give no bound.
    """
    tally = np.bincount((members >> np.uint64(64 - groups.bit_length() + 1)).astype(np.int64), minlength=groups)
    largest = np.iinfo(kind).max
    return (tally if tally.max() < largest else np.full(groups, largest)).astype(kind).tobytes()


def sketch(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """(doc_id, n, low, high, counts, fine, rare): set size, fingerprint, group counts and rarest shingles."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, low, high, counts, fine, rare = [], [], [], [], [], []
            for members in shingle_sets(batch.column(1)):
                n.append(len(members))
                low.append(members.sum(dtype=np.uint64))
                high.append(mix(members ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                counts.append(group_counts(members, GROUPS, np.uint16))
                fine.append(group_counts(members, FINE_GROUPS, np.uint8) if len(members) >= LONG else b"")
                keep = len(members) // 5 + 1
                if len(common) and len(members):
                    at = np.minimum(np.searchsorted(common, members), len(common) - 1)
                    frequent = common[at] == members
                    members = np.concatenate([members[~frequent][:keep], members[frequent][:keep]])
                rare.append(members[:keep].view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in rare])]).astype(np.int32)
            flat = np.concatenate(rare) if rare else np.zeros(0, np.int64)
            yield pa.record_batch({
                "doc_id": batch.column(0), "n": pa.array(n, pa.int64()),
                "low": np.array(low, np.uint64).view(np.int64), "high": np.array(high, np.uint64).view(np.int64),
                "counts": pa.array(counts, pa.binary()), "fine": pa.array(fine, pa.binary()),
                "rare": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
            })

    schema = "doc_id long, n long, low long, high long, counts binary, fine binary, rare array<long>"
    return documents.select("doc_id", "text").mapInArrow(rows, schema)


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups from rows sorted by their first ``keys`` columns: (rows, group borders)."""
    held: list[pa.RecordBatch] = []

    def borders(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, dtype=bool)
        new[:1] = True
        for i in range(keys):
            column = table.column(i).to_numpy()
            new[1:] |= column[1:] != column[:-1]
        return np.append(np.flatnonzero(new), table.num_rows)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if len(held) > 1 and all(batch.column(i)[-1] == held[0].column(i)[0] for i in range(keys)):
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        edge = borders(table)
        if len(edge) > 2:
            yield table.slice(0, edge[-2]), edge[:-1]
        held = table.slice(edge[-2]).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, borders(table)


def meeting_groups(points: DataFrame) -> DataFrame:
    """(meeting, doc_id): documents that share a rare shingle, each set of documents once."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for table, edge in runs(batches, 1):
            ids = table.column(1).to_numpy()
            size = np.diff(edge)
            mark_of = np.add.reduceat(mix(ids.view(np.uint64)), edge[:-1]) + size.astype(np.uint64)
            keep = size > 1
            keep &= np.isin(np.arange(len(size)), np.unique(np.where(keep, mark_of, 0), return_index=True)[1])
            for i in np.flatnonzero(keep):
                if (mark := int(mark_of[i])) in seen:
                    keep[i] = False
                elif len(seen) < 1_000_000:
                    seen.add(mark)
            rows = np.repeat(keep, size)
            yield pa.record_batch({"meeting": np.repeat(mark_of, size)[rows].view(np.int64), "doc_id": ids[rows]})

    keyed = points.select(F.explode("rare").alias("shingle"), "doc_id").repartition("shingle").sortWithinPartitions("shingle", "doc_id")
    return keyed.mapInArrow(shared, "meeting long, doc_id long").distinct()


def in_pieces(rows: DataFrame, group: str) -> DataFrame:
    """The rows with columns ``i`` and ``j``: every two rows of a group meet in some (group, i, j).

    A group of up to PIECE documents meets as a whole. A larger one is cut
    into pieces by a hash of the id, and each pair of pieces meets.
    """
    sizes = rows.groupBy(group).count().select(group, F.ceil(F.col("count") / PIECE).cast("int").alias("pieces")).where("pieces > 1")
    own = F.pmod(F.xxhash64("doc_id"), F.col("pieces")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("pieces", F.lit(1)) - 1)).alias("_other")
    dealt = rows.join(sizes, group, "left").select(rows["*"], F.coalesce(own, F.lit(0)).alias("_own"), other)
    return dealt.withColumns({"i": F.least("_own", "_other"), "j": F.greatest("_own", "_other")}).drop("_own", "_other")


class Points:
    """Count vectors of one task's documents and the bounds they give."""

    def __init__(self, n: np.ndarray, counts: list[bytes], fine: list[bytes]):
        self.n = n
        self.counts = np.frombuffer(b"".join(counts), np.uint16).reshape(-1, GROUPS)
        self.full = self.counts[:, 0] == np.iinfo(np.uint16).max
        long = np.array([len(x) > 0 for x in fine], dtype=bool)
        self.fine_row = np.where(long, np.cumsum(long) - 1, -1)
        self.fine = np.frombuffer(b"".join(fine), np.uint8).reshape(-1, FINE_GROUPS)

    def possible(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Which pairs of rows may be similar."""
        n, m = self.n[one], self.n[two]
        fits = similar(np.minimum(n, m), n, m)
        least = np.minimum(self.counts[one[fits]], self.counts[two[fits]]).sum(1, dtype=np.int64)
        fits[fits] = self.full[one[fits]] | self.full[two[fits]] | similar(least, n[fits], m[fits])
        both = np.flatnonzero(fits & (self.fine_row[one] >= 0) & (self.fine_row[two] >= 0))
        for part in np.array_split(both, len(both) // 50_000 + 1):
            least = np.minimum(self.fine[self.fine_row[one[part]]], self.fine[self.fine_row[two[part]]]).sum(1, dtype=np.int64)
            full = (self.fine[self.fine_row[one[part]], 0] == 255) | (self.fine[self.fine_row[two[part]], 0] == 255)
            fits[part] = full | similar(least, n[part], m[part])
        return fits


class CountTree:
    """A two-level R-tree of count vectors; boxes keep each group's largest count and the range of sizes."""

    def __init__(self, points: Points, begin: int, end: int):
        self.points = points
        counts, n = points.counts[begin:end], points.n[begin:end]
        slabs = np.floor(np.log(np.maximum(n, 1)) / 0.1)
        self.rows = begin + np.lexsort((counts[:, 0].astype(int) + counts[:, 1], slabs))
        self.begin, self.starts = begin, np.arange(0, len(n), LEAF)
        self.most = np.maximum.reduceat(points.counts[self.rows], self.starts, axis=0)
        self.low, self.high = (f.reduceat(points.n[self.rows], self.starts) for f in (np.minimum, np.maximum))
        self.full = np.logical_or.reduceat(points.full[self.rows], self.starts)
        self.alive = np.ones(len(n), dtype=bool)

    def take(self, member: int) -> np.ndarray:
        """Remove and return the remaining members that may be similar to this one."""
        row = self.begin + member
        point, n = self.points.counts[row], self.points.n[row]
        near = np.flatnonzero((5 * self.high >= 4 * n) & (4 * self.low <= 5 * n) & np.logical_or.reduceat(self.alive, self.starts))
        full = self.points.full[row] | self.full[near]
        near = near[full | similar(np.minimum(self.most[near], point).sum(1, dtype=np.int64), n, self.low[near])]
        places = (self.starts[near][:, None] + np.arange(LEAF)).ravel()
        places = places[places < len(self.rows)]
        places = places[self.alive[places]]
        places = places[self.points.possible(np.full(len(places), row), self.rows[places])]
        self.alive[places] = False
        return self.rows[places] - self.begin


def spanning_links(size: int, take: Callable[[int], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what is similar: each part's first member with all its others.

    ``take(i)`` removes and returns the members similar to i that are left.
    """
    seen = np.zeros(size, dtype=bool)
    for seed in range(size):
        if seen[seed]:
            continue
        seen[seed] = True
        waiting = [seed]
        while waiting:
            at = waiting.pop()
            for found in take(at).tolist():
                if not seen[found]:
                    seen[found] = True
                    waiting.append(found)
                    yield seed, found


def possible_links(meetings: DataFrame, sketches: DataFrame) -> DataFrame:
    """(a, b): enough links to connect all documents whose points allow a similarity of 0.8."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edge in runs(batches, 3):
            ids = table.column(3).to_numpy()
            points = Points(table.column(4).to_numpy(), table.column(5).to_pylist(), table.column(6).to_pylist())
            size = np.diff(edge)
            group = np.repeat(np.arange(len(size)), size)
            small = np.repeat(size <= SMALL, size)
            a, b = [], []
            for shift in range(1, min(SMALL, int(size.max()))):
                one = np.flatnonzero(small[:-shift] & (group[:-shift] == group[shift:]))
                one = one[points.possible(one, one + shift)]
                a.append(ids[one])
                b.append(ids[one + shift])
            for big in np.flatnonzero(size > SMALL):
                own = ids[edge[big] : edge[big + 1]]
                if pairs := list(spanning_links(len(own), CountTree(points, edge[big], edge[big + 1]).take)):
                    one, two = np.array(pairs).T
                    a.append(own[one])
                    b.append(own[two])
            if a:
                yield pa.record_batch({"a": np.concatenate(a), "b": np.concatenate(b)})

    placed = in_pieces(meetings, "meeting").join(sketches.select("doc_id", "n", "counts", "fine"), "doc_id")
    dealt = placed.select("meeting", "i", "j", "doc_id", "n", "counts", "fine").repartition("meeting", "i", "j")
    return dealt.sortWithinPartitions("meeting", "i", "j", "doc_id").mapInArrow(link, "a long, b long").distinct()


def verified_links(families: DataFrame) -> DataFrame:
    """(a, b): enough true links to connect all similar documents of each family (family, doc_id, text)."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edge in runs(batches, 3):
            ids = table.column(3).to_numpy()
            for begin, end in zip(edge[:-1], edge[1:], strict=True):
                sets = list(shingle_sets(table.column(4).slice(begin, end - begin)))
                n = np.array([len(x) for x in sets])
                state = {"left": np.arange(len(sets)), "flat": np.concatenate(sets), "owner": np.repeat(np.arange(len(sets)), n)}

                def take(i: int, sets=sets, n=n, state=state) -> np.ndarray:
                    at = np.minimum(np.searchsorted(sets[i], state["flat"]), n[i] - 1)
                    overlap = np.bincount(state["owner"][sets[i][at] == state["flat"]], minlength=len(n))[state["left"]]
                    hit = similar(overlap, n[i], n[state["left"]])
                    found = state["left"][hit]
                    if len(found):
                        state["left"] = state["left"][~hit]
                        keep = np.isin(state["owner"], state["left"])
                        state["flat"], state["owner"] = state["flat"][keep], state["owner"][keep]
                    return found

                if pairs := list(spanning_links(len(sets), take)):
                    one, two = np.array(pairs).T
                    yield pa.record_batch({"a": ids[begin:end][one], "b": ids[begin:end][two]})

    dealt = in_pieces(families, "family").select("family", "i", "j", "doc_id", "text").repartition("family", "i", "j")
    return dealt.sortWithinPartitions("family", "i", "j", "doc_id").mapInArrow(link, "a long, b long")


def similar_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): which documents belong together, one row per input row.

    ``component_id`` is the smallest id reachable over links, the document's
    own included. A document without words has no shingles and links with
    nothing. Rows that share an id are one document of the graph; a row
    without an id is in no component (null). Other columns are ignored.
    """
    spark = documents.sparkSession
    place = scratch_path(spark, "shingle-sketches")
    sketch(documents, common_shingles(documents)).write.parquet(place)
    rows = spark.read.parquet(place)
    sets = rows.where("n > 0 and doc_id is not null").groupBy("low", "high", "n").agg(F.min("doc_id").alias("first"))
    points = rows.join(sets.select("low", "high", "n", F.col("first").alias("doc_id")), ["low", "high", "n", "doc_id"], "left_semi")
    points = points.dropDuplicates(["doc_id", "low", "high"])
    families = component_labels(possible_links(meeting_groups(points), points))
    families = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    texts = documents.select("doc_id", "text").join(families, "doc_id").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    equal = rows.join(sets, ["low", "high", "n"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    labels = component_labels(verified_links(texts).unionByName(equal.where("a <> b")))
    labelled = rows.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return labelled.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_groups(read_table(spark, root, "documents"))


def keep_one(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays.

    Of rows that share an id one stays; rows without an id all stay.
    """
    groups = similar_groups(documents).where("doc_id = component_id").select("doc_id").distinct()
    named = documents.where("doc_id is not null").join(groups, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(documents.where("doc_id is null")).select(documents.columns)
