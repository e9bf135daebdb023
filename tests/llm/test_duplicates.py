"""Similar documents, repeated strings, leaks and vector search against brute force on small built rows."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from filmlake.llm import decontamination, near_duplicates, nearest, repeats
from filmlake.llm.words import text_slices, word_hashes


def _corpus(seed=3):
    """Texts with exact copies, copies with a few changed words, shared passages and odd rows; all invented."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 7))) for _ in range(300)]
    texts = [None, "", " \n", "one two", "ONE two", "one two three four five"]
    passage = rng.choices(words, k=30)
    for _ in range(12):
        base = rng.choices(words, k=rng.randrange(8, 120))
        texts.append(" ".join(base + passage))
        for _ in range(5):
            copy = [rng.choice(words) if rng.random() < 0.02 else w for w in base]
            texts += [" ".join(copy), " ".join(copy)]
    return texts


def _frame(spark, texts):
    return spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, n int")


def test_similarity_groups(spark):
    texts = _corpus()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and 100 * both >= 80 * (len(a) + len(sets[j]) - both) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.similar_groups(_frame(spark, texts)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_sets_too_large_to_count_may_be_similar():
    size = 6_000_000
    full = near_duplicates.group_counts(np.arange(70_000, dtype=np.uint64), near_duplicates.GROUPS, np.uint16)
    points = near_duplicates.Points(np.array([size, size, 10]), [full, full, bytes(2 * near_duplicates.GROUPS)], [b""] * 3)
    assert points.possible(np.array([0, 0]), np.array([1, 2])).tolist() == [True, False]
    assert sorted(near_duplicates.CountTree(points, 0, 3).take(0).tolist()) == [0, 1]


def test_repeated_strings(spark):
    texts = _corpus(4) + ["De " * 90, "x" * 99, "x" * 100, "x" * 100]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        want[i] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(_frame(spark, texts)).collect()} == want


def test_a_common_phrase_is_spread_over_tasks(spark):
    rng = random.Random(8)
    phrase = "the phrase that all of these share, which is long enough to be sampled wherever it stands"
    texts = ["".join(rng.choices("abcdefgh ", k=120)) + phrase + "".join(rng.choices("abcdefgh ", k=120)) for _ in range(2000)]
    found = repeats.samples(_frame(spark, texts)).toPandas()
    assert found.name.value_counts().iloc[0] >= 1000
    assert found.deal.value_counts().iloc[0] <= 20


def test_long_texts_are_sampled_in_stretches():
    rng = np.random.default_rng(3)
    data = np.concatenate([rng.integers(97, 99, 3000), np.full(500, 97), rng.integers(97, 123, 900)]).astype(np.uint8)
    offsets = np.array([0, len(data)])

    def samples_by_string(stretch):
        return {start: place for place, first, last in zip(*repeats.sampled(data, offsets, stretch), strict=True) for start in range(first, last + 1)}

    whole = samples_by_string(1 << 20)
    assert len(whole) == len(data) - 99 and samples_by_string(700) == whole == samples_by_string(101)


def test_leaks_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(900)]
    items = [(i, " ".join(rng.choices(words, k=12)), " ".join(rng.choices(words, k=4))) for i in range(30)] + [(None, "a b", "c"), (99, None, None)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(20)] + [None, ""]
    texts[3] += f" {items[7][1]} {items[7][2]} " + texts[4]
    texts[9] = f"{items[0][1]} {items[0][2]}"
    texts[5] += f" {items[8][1]}"
    found = decontamination.find_leaks(_frame(spark, texts), spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(3, 7), (9, 0)}


def test_documents_without_an_id_lose_benchmark_items(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    rows = [(None, item, 1), (1, item, 2), (1, "same id", 3), (None, "nothing of it", 4), (2, "nor here", 5), (None, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leak int")
    kept = corpus_pipeline.without_benchmark_items(spark, docs, sf001).collect()
    assert sorted(r.leak for r in kept) == [3, 4, 5, 6] and kept[0].asDict().keys() == {"doc_id", "text", "leak"}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    points = rng.integers(-50, 50, (300, 8))
    points[100:200] = points[0]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, v array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.top_k(frame, frame.where("vec_id % 50 = 0"), 5).collect()}
    want = {}
    for q in range(0, 300, 50):
        scores = points @ points[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, n + 1): (int(i), int(scores[i])) for n, i in enumerate(best)}
    assert got == want


def test_benchmark_search_matches_a_plain_one(spark, monkeypatch):
    """Items and texts of few words, so that many items come near the threshold; small tables split the search."""
    rng = np.random.default_rng(8)
    vocabulary = [f"w{i}" for i in range(300)]
    parts = [" ".join(rng.choice(vocabulary, 12)) for _ in range(120)]
    items = spark.createDataFrame([(i, x, "") for i, x in enumerate(parts)], "item_id long, question string, answer string")
    weights: dict[int, dict[str, float]] = {}
    names = {int(word_hashes(*next(text_slices(pa.array([w])))[1:])[0].view(np.int64)[0]): w for w in vocabulary}
    for row in decontamination.weighted_terms(items).collect():
        weights.setdefault(row.item_id, {})[names[row.term]] = row.weight
    texts = [" ".join(rng.permutation(np.concatenate([rng.choice(vocabulary, 40), parts[i].split()[: 6 + i % 7]]))) for i in range(120)]
    texts += ["", " ".join(parts[:40]), " ".join(rng.choice(vocabulary, 900))]
    step = 16  # A passage is twice as long as the longest item, 16 words at least.
    expected = {}
    for row, text in enumerate(texts):
        words = text.split()
        for begin in range(0, len(words), step):
            here = set(words[begin : begin + 2 * step])
            for item, terms in weights.items():
                score = sum(w for term, w in terms.items() if term in here)
                if score >= 0.6:
                    expected[row, item] = max(round(score, 6), expected.get((row, item), 0))
    (index,) = decontamination._indexes(items)
    for cells in (4_000_000, 50):
        monkeypatch.setattr(decontamination, "CELLS", cells)
        found = {(row, item): round(score, 6) for row, item, score, *_ in decontamination.leaks_of(pa.array(texts), index, 0.6, 0.0)}
        assert len(found) > 60 and found == expected
