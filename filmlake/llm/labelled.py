"""Labelled training samples: which rows may teach a model, and a bounded pick of them."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """True for the rows kept for evaluation: crc32 of the id as text falls in ``fold``.

    A null id belongs to no fold and is never held out.
    """
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, held: Column, per_class: int) -> pd.DataFrame:
    """At most ``per_class`` documents of each class (columns text and label) as a local frame.

    Rows are picked in hash order of their id, so the pick does not depend on
    partitioning. ``held`` marks rows of ``labels`` that must not be learned
    from. A document labelled twice counts once, with its larger label; rows
    without a label, an id or a text teach nothing.
    """
    one = (
        labels.where(~held & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    picked = [
        one.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)
    ]
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    rows = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("doc_id", "text", "label")
    return rows.toPandas().sort_values(["doc_id", "text"]).drop_duplicates("doc_id")[["text", "label"]].reset_index(drop=True)


def fit_logistic(features, target, ridge: float = 1e-3, steps: int = 50):
    """Weights (intercept last) of a ridge logistic regression, by Newton steps."""
    import numpy as np

    x = np.column_stack([np.asarray(features, dtype=float), np.ones(len(target))])
    y = np.asarray(target, dtype=float)
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge * max(1, len(y)))
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9)
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
