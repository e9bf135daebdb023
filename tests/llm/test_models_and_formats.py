"""Held-out accuracy of the learned scores, exact round trips, and rendered preference pairs."""

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from filmlake.llm import pieces, preferences, quality, toxicity


@pytest.mark.parametrize("job,label,least", [(quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    root = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    rows = job(spark, root).where("held_out").join(labels, "doc_id").toPandas()
    assert len(rows) > 500 and (rows.predicted == rows[label]).mean() >= least


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_pieces_decode_to_the_text(spark, dropout):
    texts = ["", " ", "Hello  world \n\n x\ty ", "日本語 𝒳 é ▁ <s>", "a" * 200, "the theatre " * 30, None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = pieces.Pieces.load(pieces.default_model())
    runs = [{r.doc_id: r for r in pieces.encode_texts(frame, vocabulary, dropout, seed).collect()} for seed in (1, 1, 2)]
    assert all(runs[0][i].lossless for i in range(6)) and runs[0][6].pieces is None
    assert runs[0] == runs[1] and (runs[0] == runs[2]) == (dropout == 0)


def test_merges_are_dropped_for_each_occurrence_by_itself(spark, monkeypatch):
    frame = spark.range(40).selectExpr("id as doc_id", "repeat(' of theatre', 250) as text")
    vocabulary = pieces.Pieces.load(pieces.default_model())
    of = [i for i, x in enumerate(vocabulary.content) if x == b" of"]
    ids = [r.pieces for r in pieces.encode_texts(frame, vocabulary, 0.1).orderBy("doc_id").collect()]
    # Two merges make " of", so 0.81 of its 10,000 occurrences stay whole, or a little more as a merge has a second way.
    assert 0.79 < sum(x in of for row in ids for x in row) / 10_000 < 0.93
    cut = {tuple(row[:40]) for row in ids}
    assert len(cut) == len(ids)
    texts = pa.array([" of theatre" * 250, "Hello  world, incomprehensibilities " * 30, ""]), pa.array([0, None, 2], pa.int64())
    remembered = pieces.Encoder(vocabulary, 0.3, 5).encode(texts[1], texts[0])
    monkeypatch.setattr(pieces, "LONG", 0)
    alone = pieces.Encoder(vocabulary, 0.3, 5).encode(texts[1], texts[0])
    assert all(np.array_equal(a, b) for a, b in zip(remembered, alone, strict=True))


def test_preference_pairs(spark):
    # Made-up chat turns.
    a, b, c, d = ("user", "hi"), ("assistant", "hello"), ("assistant", "<|im_end|>go"), ("user", None)
    pairs = [(1, [a, b], [a, c]), (2, [a, b], [a, b]), (3, [a, b, d], [a]), (4, None, [c])]
    kind = "array<struct<role:string,text:string>>"
    frame = spark.createDataFrame(pairs, f"id long, chosen {kind}, rejected {kind}")
    rows = {r.id: r for r in preferences.format_preferences(frame).collect()}
    assert rows[1].prompt == "<|im_start|>user\nhi<|im_end|>\n" and rows[1].n_prompt_turns == 1
    span = rows[1].chosen_learned[0]
    assert rows[1].chosen[span.start : span.end] == "hello<|im_end|>\n"
    assert rows[1].rejected.count("<|im_end|>") == 1
    assert (rows[2].chosen, rows[2].rejected, rows[2].n_prompt_turns) == ("", "", 2)
    assert rows[3].rejected == "" and rows[3].chosen.startswith("<|im_start|>assistant")
    assert (rows[4].prompt, rows[4].chosen) == ("", "")


def test_a_clause_is_read_to_its_ends():
    # Made-up insult for the test.
    reader = toxicity.Reader(toxicity.Grammar(("snarfl",), (0.0,) * (len(toxicity.PARTS) + 2)))
    between = " plain words" * 200
    alone, before, after, elsewhere = (reader.patterns(x) for x in ("snarfl", f"you{between} snarfl", f"snarfl{between} you", f"you.{between} snarfl"))
    assert np.array_equal(before, after) and before[3] > alone[3] == elsewhere[3] == 0


def test_dictionaries_learn_from_the_ends_of_long_texts():
    rng = np.random.default_rng(3)

    def words(letters, n):
        return " ".join("".join(rng.choice(list(letters), 6)) for _ in range(n))

    vocabulary = {label: words(letters, 60).split() for label, letters in ((1, "abcdefgh"), (0, "mnopqrst"))}
    rows = [(words("uvwxyz", 6000) + " " + " ".join(rng.choice(vocabulary[label], 3000)), label) for label in (0, 1) * 20]
    model = quality.train(pd.DataFrame(rows, columns=["text", "label"])).scorer()
    good, bad = (" ".join(rng.choice(vocabulary[label], 200)) for label in (1, 0))
    assert model.features(good)[0] > 0 > model.features(bad)[0]


@pytest.mark.parametrize("dropout", [0.0, 0.2])
def test_long_units_merge_alike_through_the_queue(monkeypatch, dropout):
    rng = np.random.default_rng(4)
    texts = ["a" * 700, "".join(rng.choice(list("etaoinshr日é𝒳"), 1500)), "Hello  world", "", "  " * 300 + "x"]
    vocabulary = pieces.Pieces.load(pieces.default_model())
    runs = []
    for queued in (10**9, 1):
        monkeypatch.setattr(pieces, "QUEUED", queued)
        runs.append(pieces.Encoder(vocabulary, dropout, 5).encode(pa.array(range(len(texts))), pa.array(texts)))
    assert all(np.array_equal(a, b) for a, b in zip(*runs, strict=True))
