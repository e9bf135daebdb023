"""Finds test items of a benchmark inside training documents.

The items form an inverted index with BM25 weights, scaled so that an item's
own text scores 1. Every passage of every document is a query, and all items
that reach the threshold are retrieved, as in block-max WAND:

* Frequent terms cannot reach the threshold by themselves. An item's frequent
  terms are taken as matched and only the others are looked up.
* Items lie in blocks, and each term keeps its largest weight per block. A
  block whose bound stays below the threshold is skipped with all its items.
* Only items of the remaining blocks are scored exactly.

A retrieved item counts as leaked if enough of its question and of its answer
is found in the document, as runs of three words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.words import ranges, text_slices, word_hashes, word_runs
from filmlake.sources.tables import read_table

K1, B = 1.2, 0.75
THRESHOLD = 0.6
OVERLAP = 0.6
BLOCK = 4
"""Items per block."""
ITEMS_PER_PASS = 20_000
"""Items indexed at once; a larger benchmark takes more passes over the documents."""
CELLS = 4_000_000
"""Bounds of passages and blocks that are held at once; this limits memory and changes no result."""
FREQUENT = 0.03
"""Terms in more than this share of the items are taken as matched in the bounds."""

RESULT = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, tf, length) of the items' whole texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                words, first = word_hashes(data, offsets)
                for i in range(len(first) - 1):
                    terms, tf = np.unique(words[first[i] : first[i + 1]], return_counts=True)
                    same = pa.array(np.full(len(terms), batch.column(0)[row + i].as_py(), dtype=np.int64))
                    length = np.full(len(terms), first[i + 1] - first[i])
                    yield pa.record_batch({"item_id": same, "term": terms.view(np.int64), "tf": tf, "length": length})

    text = F.concat_ws(" ", "question", "answer").alias("text")
    return items.select("item_id", text).mapInArrow(rows, "item_id long, term long, tf long, length long")


def weighted_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, weight, length): BM25 weights, each item's adding up to 1. Statistics cover all items."""
    terms = item_terms(items)
    totals = terms.groupBy("item_id").agg(F.first("length").alias("n")).agg(F.count("*").alias("items"), F.avg("n").alias("mean"))
    frequency = terms.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log(1 + (F.col("items") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    gain = F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("length") / F.col("mean")))
    scored = terms.join(frequency, "term").crossJoin(totals).withColumn("weight", idf * gain)
    own = scored.groupBy("item_id").agg(F.sum("weight").alias("own"))
    return scored.join(own, "item_id").select("item_id", "term", (F.col("weight") / F.col("own")).alias("weight"), "length", (F.col("df") / F.col("items")).alias("share"))


@dataclass(frozen=True)
class Index:
    """The inverted index of one pass, small enough to send with every task."""

    items: np.ndarray
    terms: np.ndarray
    """Sorted hashes of all terms; the arrays below follow this order."""
    block_at: np.ndarray
    """Where each term's blocks begin; frequent terms have none."""
    blocks: np.ndarray
    block_most: np.ndarray
    rest: np.ndarray
    """Per block, the most that frequent terms can add to one of its items."""
    item_at: np.ndarray
    """Where each item's terms begin in the two arrays below."""
    item_terms: np.ndarray
    item_weights: np.ndarray
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    longest: int


def _words(texts: pa.Array) -> list[np.ndarray]:
    """Word hashes of each text."""
    found = []
    for _, data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets)
        found += np.split(words, first[1:-1])
    return found


def build_index(items: DataFrame, postings: DataFrame) -> Index | None:
    """The index over ``items``, of which there are at most ITEMS_PER_PASS."""
    rows = postings.toPandas()
    if not len(rows):
        return None
    texts = items.select("item_id", "question", "answer").toPandas().drop_duplicates("item_id").set_index("item_id")
    rows = rows.sort_values(["item_id", "term"]).reset_index(drop=True)
    ids = np.unique(rows.item_id.to_numpy())
    rows["item"] = np.searchsorted(ids, rows.item_id)
    rows["block"] = rows.item // BLOCK
    frequent = rows.share > max(FREQUENT, 1.5 / len(ids))
    rest = rows[frequent].groupby("item").weight.sum().reindex(range(len(ids)), fill_value=0.0).to_numpy()
    terms = np.sort(rows.term.unique().view(np.uint64))
    most = rows[~frequent].groupby(["term", "block"], as_index=False).weight.max()
    most["at"] = np.searchsorted(terms, most.term.to_numpy().view(np.uint64))
    most = most.sort_values(["at", "block"])
    parts = [_words(pa.array(texts.loc[ids, name].tolist(), pa.string())) for name in ("question", "answer")]
    item_at = np.searchsorted(rows["item"], np.arange(len(ids) + 1))
    item_terms = np.searchsorted(terms, rows.term.to_numpy().view(np.uint64))
    return Index(
        ids, terms, np.searchsorted(most["at"], np.arange(len(terms) + 1)), most.block.to_numpy(), most.weight.to_numpy(),
        np.maximum.reduceat(rest, np.arange(0, len(ids), BLOCK)), item_at, item_terms, rows.weight.to_numpy(), *parts, int(rows.length.max()),
    )


def promising(index: Index, words: np.ndarray, first: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(text, terms, blocks) of each passage with blocks that may reach the threshold.

    Passages are two item lengths long and start every item length, so a
    copied item lies whole in one of them.
    """
    step = max(16, index.longest)
    at = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    hit = np.flatnonzero(index.terms[at] == words)
    text = np.searchsorted(first, hit, "right") - 1
    passages = np.concatenate([[0], np.cumsum((np.diff(first) + step - 1) // step)])
    own = passages[text] + (hit - first[text]) // step
    n = index.block_at[at[hit] + 1] - index.block_at[at[hit]]
    blocks, count = len(index.rest), int(passages[-1])
    starts_text = np.zeros(count + 1, dtype=bool)
    starts_text[passages] = True
    before = np.concatenate([[0], np.cumsum(np.bincount(own, weights=n, minlength=count))])
    begin = 0
    while begin < count:
        end = min(begin + CELLS // blocks, int(np.searchsorted(before, before[begin] + CELLS, "right")) - 1)
        end = max(begin + 1, end)
        # A passage's second half is the first half of the one after it, so that one is read as well.
        here = slice(*np.searchsorted(own, [begin, end + 1]))
        entry = ranges(index.block_at[at[hit[here]]], n[here])
        key = np.repeat(own[here] - begin, n[here]) * blocks + index.blocks[entry]
        bound = np.bincount(key, weights=index.block_most[entry], minlength=(end + 1 - begin) * blocks).reshape(-1, blocks)
        most = bound[:-1] + np.where(starts_text[begin + 1 : end + 1, None], 0, bound[1:])
        passage, block = np.nonzero(most + index.rest >= threshold)
        cuts = np.flatnonzero(np.diff(passage, prepend=-1))
        for one, its_blocks in zip((begin + passage[cuts]).tolist(), np.split(block, cuts[1:]), strict=False):
            row = int(np.searchsorted(passages, one, "right")) - 1
            word = first[row] + (one - passages[row]) * step
            yield row, at[hit[slice(*np.searchsorted(hit, [word, min(word + 2 * step, first[row + 1])]))]], its_blocks
        begin = end


class _Runs:
    """The runs of words in one text, sorted once for all parts that are looked for."""

    def __init__(self, words: np.ndarray):
        self.words, self.sorted = words, {}

    def share(self, part: np.ndarray) -> float:
        """Share of a part's runs of three words that the text holds; a part under six words has shorter runs."""
        width = min(3, (len(part) + 1) // 2)
        if not width:
            return 1.0
        if width not in self.sorted:
            self.sorted[width] = np.append(np.unique(word_runs(self.words, width)), np.uint64(0))
        runs, known = word_runs(part, width), self.sorted[width]
        return float((known[np.searchsorted(known[:-1], runs)] == runs).mean())


def leaks_of(texts: pa.Array, index: Index, threshold: float, overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
    """(row, item_id, score, question_overlap, answer_overlap) of every item found in the texts."""
    present = np.zeros(len(index.terms), dtype=bool)
    for row, data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets)
        best: dict[tuple[int, int], float] = {}
        for text, terms, blocks in promising(index, words, first, threshold):
            items = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            items = items[items < len(index.items)]
            n = index.item_at[items + 1] - index.item_at[items]
            entry = ranges(index.item_at[items], n)
            present[terms] = True
            scores = np.add.reduceat(index.item_weights[entry] * present[index.item_terms[entry]], np.cumsum(n) - n)
            present[terms] = False
            for i in np.flatnonzero(scores >= threshold):
                place = text, int(items[i])
                best[place] = max(float(scores[i]), best.get(place, 0.0))
        last, runs = -1, _Runs(words[:0])
        for (text, item), score in best.items():
            if text != last:
                last, runs = text, _Runs(words[first[text] : first[text + 1]])
            question, answer = runs.share(index.questions[item]), runs.share(index.answers[item])
            if question >= overlap and answer >= overlap:
                yield row + text, int(index.items[item]), min(score, 1.0), question, answer


def _search(documents: DataFrame, index: Index, threshold: float, overlap: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = [(batch.column(0)[row].as_py(), *rest) for row, *rest in leaks_of(batch.column(1), index, threshold, overlap)]
            names = ("doc_id", "item_id", "score", "question_overlap", "answer_overlap")
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
            columns = list(zip(*leaks, strict=True)) if leaks else [()] * 5
            yield pa.record_batch({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)})

    return documents.select("doc_id", "text").mapInArrow(search, RESULT)


def _indexes(items: DataFrame) -> Iterator[Index]:
    """Indexes that together hold all items, each small enough for a task."""
    items = items.where("item_id is not null").dropDuplicates(["item_id"])
    passes = -(-items.count() // ITEMS_PER_PASS)
    postings = weighted_terms(items)
    for part in range(passes):
        own = F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part
        if index := build_index(items.where(own), postings.where(own)):
            yield index


def find_leaks(documents: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap): items found in documents.

    ``items`` has item_id, question and answer; a null part counts as empty,
    and an empty part as found. Items without words or id are never found, of
    items that share an id one counts. Documents with a null or empty text
    have no passages. Each row of ``documents`` is searched on its own, so a
    repeated row gives repeated results.
    """
    found = documents.sparkSession.createDataFrame([], RESULT)
    for index in _indexes(items):
        found = found.unionByName(_search(documents, index, threshold, overlap))
    return found


def without_leaks(documents: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """The documents in which :func:`find_leaks` finds no item, with all their columns.

    Rows are judged as they are read, so nothing is joined or shuffled, and
    rows without an id or with a repeated one are treated like any other.
    """

    def clean(index: Index):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(batch.num_rows, dtype=bool)
                kept[[row for row, *_ in leaks_of(batch.column("text"), index, threshold, overlap)]] = False
                yield batch.filter(pa.array(kept))

        return keep

    for index in _indexes(items):
        documents = documents.mapInArrow(clean(index), documents.schema)
    return documents


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """(item_id, question, answer): the answer is an item's last sentence, with those before it up to three words."""
    split = r"(?s)^(.*[.!?])\s+(\S+\s+\S+\s+\S.*)$"
    whole = F.col("text").rlike(split)
    question = F.when(whole, F.regexp_extract("text", split, 1)).otherwise(F.col("text"))
    return benchmark.select("item_id", question.alias("question"), F.when(whole, F.regexp_extract("text", split, 2)).otherwise("").alias("answer"))


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, root, "documents"), question_and_answer(read_table(spark, root, "benchmark")))
