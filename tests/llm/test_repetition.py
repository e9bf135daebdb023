"""Repetition measures against brute force over every pair of places."""

import random
import re

import numpy as np

from filmlake.llm import repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _longest_again(words):
    """For each place, the longest run beginning there that begins elsewhere too."""
    lengths = []
    for i in range(len(words)):
        best = 0
        for j in range(len(words)):
            k = 0
            while j != i and max(i, j) + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            best = max(best, k)
        lengths.append(best)
    return lengths


def _measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    longest = max([n for n in _longest_again(words) if n >= 5], default=0)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "repeat_chars": sum(len(words[i]) for i in repeated),
        "longest_repeat": longest,
    }


def _texts(seed=3, n=300):
    rng = random.Random(seed)
    words = ["a", "b", "é", "𝒳y", "#*", "c d"]
    gaps = [" ", "  ", "\n", "\t", "\x1c "]
    made = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(45))) for _ in range(n)]
    line = "one line of plain words here\n"
    return [None, "", " \n ", line * 7, "x " * 40, "\n\nA b\nA b\nA b ", *made]


def test_suffix_lengths_match_brute_force():
    rng = random.Random(1)
    texts = [[rng.randrange(3) for _ in range(rng.randrange(30))] for _ in range(60)] + [[7] * 50, []]
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    units = np.array([u for t in texts for u in t], dtype=np.uint64)
    assert repetition.repeat_lengths(units, first).tolist() == [n for t in texts for n in _longest_again(t)]
    expected = [n if n >= 6 else 0 for t in texts for n in _longest_again(t)]
    assert repetition.repeat_lengths(units, first, 6).tolist() == expected


def test_measures_match_brute_force(spark):
    texts = _texts()
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, repetition string")
    rows = repetition.measure_repetition(documents).collect()
    assert {r.doc_id: r.repetition.asDict() for r in rows} == {i: _measures(t) for i, t in enumerate(texts)}


def test_verdicts_and_other_columns(spark):
    rng = random.Random(8)
    varied = " ".join(f"w{rng.randrange(10**6)}" for _ in range(400))
    passage = " ".join(f"p{i}" for i in range(45))
    texts = {
        "varied": varied,
        "short": "only a few words",
        "looped": "the same five words again " * 30,
        "one long repeat": f"{varied[:2000]} {passage} {varied[2000:]} {passage}",
        "missing": None,
    }
    rows = [(name, text, name) for name, text in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id string, text string, kept string")
    judged = {r.doc_id: (r.base_failed, r.kept) for r in repetition.judge_repetition(documents).collect()}
    assert judged == {
        "varied": (False, True),
        "short": (True, False),
        "looped": (True, False),
        "one long repeat": (False, True),
        "missing": (True, False),
    }
    longer = " ".join(f"p{i}" for i in range(60))
    assert not repetition.judge_repetition(
        spark.createDataFrame([(f"{varied} {longer} {longer}",)], "text string")
    ).first().kept
    kept = repetition.keep_varied(documents.unionByName(documents))
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect())) == sorted(2 * [(n, texts[n], n) for n in ("one long repeat", "varied")])
    assert repetition.keep_varied(documents.limit(0)).count() == 0


def test_a_very_long_text(spark):
    line = "word after word after word in a long line"
    text = "\n".join([line] * 300_000)
    row = repetition.judge_repetition(spark.createDataFrame([(text,)], "text string")).first()
    words = 300_000 * len(line.split())
    assert (row.repetition.n_repeat_words, row.repetition.longest_repeat) == (words, words - len(line.split()))
    assert row.repetition.n_dup_lines == 299_999 and not row.kept
