"""Toxicity from a weighted pattern grammar over clauses.

Words become symbols: insult, threat, target, negation, reported speech or
other. Five small transducers read a clause's symbols side by side (they are
composed into one transition table) and say what the clause does: insults,
threatens, addresses someone, negates, reports somebody else's words. A
document's score weighs its matched clauses by these patterns; an isolated
word counts only through the clause it stands in.

The insult stems of each language and the weights of the patterns are learned
from labelled documents.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.labelled import fit_logistic, held_out, labelled_sample
from filmlake.sources.tables import read_table

SAMPLE_PER_CLASS = 4000
"""Labelled documents of each class that the grammar is fitted on, at most."""

# Words of each closed class, in English, French, German and Spanish.
THREATS = "kill hurt destroy tuer frapper töten schlagen matar golpear".split()
TARGETS = "you your yours yourself tu toi ton vous du dich dein ihr tú ti usted vosotros".split()
NEGATIONS = "not never no isn't aren't pas jamais nicht nie kein nunca jamás".split()
REPORTS = "said says wrote quoted called dit disait sagte schrieb dijo escribió".split()

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
CLOSED = {w: s for words, s in ((THREATS, THREAT), (TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT)) for w in words}

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_ENDS = ".!?;:\n"
_CLAUSE_END = re.compile(f"[{_CLAUSE_ENDS}]")

# Each transducer: next state by (state, symbol), where the symbol's absence means "stay".
_INSULTS = {(0, INSULT): 1}
_THREATENS = {(0, THREAT): 1, (1, TARGET): 2, (0, TARGET): 3, (3, THREAT): 2}
_ADDRESSES = {(0, TARGET): 1}
_NEGATES = {(0, NEGATION): 1, (1, OTHER): 2, (2, OTHER): 0, (1, INSULT): 3, (2, INSULT): 3, (1, THREAT): 3, (2, THREAT): 3}
_REPORTS = {(0, REPORT): 1, (1, INSULT): 2, (1, THREAT): 2}
PARTS = ((_INSULTS, 2, {1}), (_THREATENS, 4, {2}), (_ADDRESSES, 2, {1}), (_NEGATES, 4, {3}), (_REPORTS, 3, {2}))
"""The transducers with their number of states and accepting states."""


def compose() -> tuple[np.ndarray, list[tuple[bool, ...]]]:
    """The product of all transducers: a table (state, symbol) -> state, and what each state accepts."""
    states = list(itertools.product(*(range(n) for _, n, _ in PARTS)))
    number = {state: i for i, state in enumerate(states)}
    table = np.zeros((len(states), 6), dtype=np.int32)
    for state in states:
        for symbol in range(6):
            moved = tuple(step.get((s, symbol), s) for s, (step, _, _) in zip(state, PARTS, strict=True))
            table[number[state], symbol] = number[moved]
    return table, [tuple(s in accept for s, (_, _, accept) in zip(state, PARTS, strict=True)) for state in states]


@dataclass(frozen=True)
class Grammar:
    """Insult stems (matched at the start of a word) and the weights of the clause patterns."""

    stems: tuple[str, ...]
    weights: tuple[float, ...]


class Reader:
    """The compiled grammar of one task."""

    def __init__(self, grammar: Grammar):
        self.grammar = grammar
        self.cues = ahocorasick.Automaton()
        for word in {*grammar.stems, *THREATS}:
            self.cues.add_word(word, len(word))
        self.cues.make_automaton()
        self.stems = tuple(grammar.stems)
        table, self.accepts = compose()
        self.table = table.tolist()

    def symbol(self, word: str) -> int:
        return INSULT if word.startswith(self.stems) else CLOSED.get(word, OTHER)

    def patterns(self, text: str) -> np.ndarray:
        """Logarithmic counts of the text's clauses by pattern; all zero where no cue occurs."""
        text = text.lower()
        found = np.zeros(len(PARTS) + 1)
        clause_end = 0
        for last, length in self.cues.iter(text):
            start = last - length + 1
            if start < clause_end or (start and text[start - 1].isalpha()):
                continue
            clause_start = max(clause_end, *(text.rfind(end, clause_end, start) + 1 for end in _CLAUSE_ENDS))
            after = _CLAUSE_END.search(text, last + 1)
            clause_end = after.start() if after else len(text)
            state = 0
            for word in _WORD.finditer(text, clause_start, clause_end):
                state = self.table[state][self.symbol(word.group())]
            insults, threatens, addresses, negates, reports = self.accepts[state]
            if insults or threatens:
                found += [1, insults, threatens, addresses, negates, reports]
        return np.minimum(found, 1) + np.log1p(found) / 4

    def score(self, text: str) -> float:
        value = self.patterns(text) @ np.array(self.grammar.weights[:-1]) + self.grammar.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def _stems_of(text: str, shortest: int = 3, longest: int = 8) -> set[tuple[str, str]]:
    """(stem, following word) for every beginning of every word."""
    words = _WORD.findall(text.lower())
    pairs = set(zip(words, [*words[1:], ""], strict=True))
    return {(word[:n], after) for word, after in pairs for n in range(shortest, min(longest, len(word)) + 1)}


def learn_stems(sample: pd.DataFrame, lift: float = 50.0) -> tuple[str, ...]:
    """Word beginnings that mark toxic texts.

    A stem's support is the number of different words that follow it in toxic
    texts, so a text that was copied many times supports its words once. A
    stem qualifies if its share of the toxic texts is ``lift`` times its share
    of the clean ones, and its support is too large to be chance among all the
    stems tried. Of stems that extend one another the best supported stays,
    the longer one on a tie.
    """
    texts = sample.drop_duplicates("text")
    followers: dict[str, set[str]] = {}
    n_toxic = n_clean = 0
    for text in texts.text[texts.label == 1]:
        n_toxic += 1
        for stem, after in _stems_of(text):
            followers.setdefault(stem, set()).add(after)
    support = {stem: len(after) for stem, after in followers.items() if len(after) >= 3}
    clean: Counter[str] = Counter()
    for text in texts.text[texts.label == 0]:
        n_clean += 1
        clean.update({stem for stem, _ in _stems_of(text)} & support.keys())
    if not support:
        return ()
    least = (np.log(len(support)) + 1) / np.log((n_toxic + n_clean) / n_toxic)
    chosen: list[str] = []
    for stem in sorted(support, key=lambda s: (-support[s], -len(s), s)):
        pure = support[stem] / n_toxic >= lift * (clean[stem] + 0.5) / (n_clean + 1)
        if pure and support[stem] >= least and not any(stem.startswith(x) or x.startswith(stem) for x in chosen):
            chosen.append(stem)
    return tuple(sorted(chosen))


def train(sample: pd.DataFrame) -> Grammar:
    """A grammar learned from labelled texts (columns text and label; 1 is toxic).

    With a class missing, every score is the share of toxic rows (0 without rows).
    """
    if sample.label.nunique() < 2:
        share = float(sample.label.mean()) if len(sample) else 0.0
        return Grammar((), (0.0,) * (len(PARTS) + 1) + (float(np.log((share + 1e-3) / (1 - share + 1e-3))),))
    stems = learn_stems(sample)
    reader = Reader(Grammar(stems, (0.0,) * (len(PARTS) + 2)))
    weights = fit_logistic(np.array([reader.patterns(x) for x in sample.text]), sample.label, ridge=1e-4)
    return Grammar(stems, tuple(map(float, weights)))


def score_toxicity(documents: DataFrame, grammar: Grammar) -> DataFrame:
    """The documents with a column ``toxicity`` (0 to 1, higher is more toxic).

    Every row is kept; a null or empty text has no matched clause. An input
    column of that name is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(grammar)
        for texts in batches:
            yield pd.Series([reader.score(x or "") for x in texts], dtype="float64")

    return documents.withColumn("toxicity", score(F.coalesce("text", F.lit(""))))


def fit(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Grammar:
    """A grammar learned from labelled documents outside the evaluation fold (fold 1 of 3)."""
    return train(labelled_sample(documents, labels, "toxic", held_out("doc_id", 3, 1), per_class))


def document_toxicity(spark: SparkSession, root: str, flag: float = 0.7) -> DataFrame:
    """Toxicity score and decision of every document."""
    documents = read_table(spark, root, "documents")
    scored = score_toxicity(documents.select("doc_id", "text"), fit(documents, read_table(spark, root, "labels")))
    return scored.select(
        "doc_id",
        held_out("doc_id", 3, 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= flag).cast("int").alias("predicted"),
    )
