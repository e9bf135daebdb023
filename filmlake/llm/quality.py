"""Text quality from compression: which dictionary shortens a text more?

Two zstandard dictionaries are trained, one on text labelled good and one on
text labelled bad. A text is compressed with both; the size difference,
divided by the larger size, says which class it resembles. Text that repeats
itself shrinks alike under both, so its shortfall from the size that good
texts keep counts as well. A logistic curve fitted on labelled texts that
trained neither dictionary turns the two into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.labelled import fit_logistic, held_out, labelled_sample
from filmlake.sources.tables import read_table

BLOCK = 2048
"""Bytes compressed at a time: small enough that the dictionary, not the text itself, does the work."""

BLOCKS_PER_TEXT = 8
"""Blocks that one text gives a dictionary, at most, so that a long text does not crowd out the others."""

SAMPLE_PER_CLASS = 3000
"""Labelled documents of each class that a model is fitted on, at most."""


@dataclass(frozen=True)
class CompressionModel:
    """Two trained dictionaries and the calibration curve; small enough to send with every task."""

    good: bytes
    bad: bytes
    usual_share: float
    weights: tuple[float, float, float]

    def scorer(self) -> "Scorer":
        return Scorer(self)


class Scorer:
    """Compressors of one model, made once per task."""

    def __init__(self, model: CompressionModel):
        self.model = model
        self.good, self.bad = (_compressor(x) for x in (model.good, model.bad))

    def features(self, text: str) -> tuple[float, float]:
        """The normalised size difference, positive where the good dictionary wins, and the shortfall.

        The shortfall is how far the text's mean compressed share lies below
        the share that good texts keep. Both are 0 for an empty text.
        """
        data = text.encode("utf-8", "surrogatepass")
        good = bad = shares = blocks = 0
        for start in range(0, len(data), BLOCK):
            block = data[start : start + BLOCK]
            with_good, with_bad = len(self.good.compress(block)), len(self.bad.compress(block))
            good, bad, blocks = good + with_good, bad + with_bad, blocks + 1
            shares += min(with_good, with_bad) / len(block)
        share = shares / blocks if blocks else self.model.usual_share
        return 20 * (bad - good) / max(bad, good, 1), 10 * max(0.0, self.model.usual_share - share)

    def score(self, text: str) -> float:
        difference, shortfall = self.features(text)
        a, b, c = self.model.weights
        return float(1 / (1 + np.exp(-np.clip(a * difference + b * shortfall + c, -30, 30))))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=3, write_content_size=False)
    data = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False, write_dict_id=False)


def _spread_blocks(data: bytes) -> list[bytes]:
    """All blocks of a text, or BLOCKS_PER_TEXT at equal distances from its first to its last."""
    last = max(0, len(data) - 1) // BLOCK
    chosen = range(last + 1) if last < BLOCKS_PER_TEXT else [i * last // (BLOCKS_PER_TEXT - 1) for i in range(BLOCKS_PER_TEXT)]
    return [data[i * BLOCK : (i + 1) * BLOCK] for i in chosen if data]


def _dictionary(texts: list[str], size: int) -> bytes:
    """A dictionary trained on blocks of the texts; empty where there is too little text to train one."""
    blocks = [block for x in texts for block in _spread_blocks(x.encode("utf-8", "surrogatepass"))]
    if len(blocks) < 16 or sum(map(len, blocks)) < 10 * 1024:
        return b""
    return zstandard.train_dictionary(min(size, sum(map(len, blocks)) // 8), blocks).as_bytes()


def train(sample: pd.DataFrame, dictionary_size: int = 64 * 1024) -> CompressionModel:
    """Fit a model on labelled texts (columns text and label; 1 is good).

    Even rows train the dictionaries, odd rows the calibration. With a class
    missing, every score is the share of good rows (0.5 without rows).
    """
    share = float(sample.label.mean()) if len(sample) else 0.5
    flat = CompressionModel(b"", b"", 0.0, (0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3)))))
    order = sample.groupby("label").cumcount()
    first, second = sample[order % 2 == 0], sample[order % 2 == 1]
    if first.label.nunique() < 2 or second.label.nunique() < 2:
        return flat
    good, bad = (_dictionary(list(first.text[first.label == value]), dictionary_size) for value in (1, 0))
    if not good or not bad:
        return flat
    whole = Scorer(CompressionModel(good, bad, 1.0, (0.0, 0.0, 0.0)))
    shares = [1 - whole.features(x)[1] / 10 for x in first.text[first.label == 1] if x]
    usual = float(np.quantile(shares, 0.02)) if shares else 0.0
    scorer = Scorer(CompressionModel(good, bad, usual, (0.0, 0.0, 0.0)))
    weights = fit_logistic([scorer.features(x) for x in second.text], second.label)
    return CompressionModel(good, bad, usual, tuple(map(float, weights)))


def score_quality(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """The documents with a column ``quality_score`` (0 to 1, higher is better).

    Every row is kept; a null text is scored as an empty one, whose score is
    the calibration's value for no difference and no shortfall. An input column of that name
    is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for texts in batches:
            yield pd.Series([scorer.score(x or "") for x in texts], dtype="float64")

    return documents.withColumn("quality_score", score(F.coalesce("text", F.lit(""))))


def fit(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> CompressionModel:
    """A model learned from labelled documents outside the evaluation fold (fold 0 of 5)."""
    return train(labelled_sample(documents, labels, "quality", held_out("doc_id", 5, 0), per_class))


def document_quality(spark: SparkSession, root: str, accept: float = 0.3) -> DataFrame:
    """Quality score and decision of every document."""
    documents = read_table(spark, root, "documents")
    scored = score_quality(documents.select("doc_id", "text"), fit(documents, read_table(spark, root, "labels")))
    return scored.select(
        "doc_id",
        held_out("doc_id", 5, 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= accept).cast("int").alias("predicted"),
    )
