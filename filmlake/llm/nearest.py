"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it, and the
index is laid out in that order, so neighbouring rows form thin rings around
a pivot. The triangle inequality bounds how well any vector of a ring can
score for a query; rings are visited from the most promising outwards, and a
query stops once no ring left can beat its k-th best score.

Inner products become distances by one extra coordinate that gives all
indexed vectors the same length, so the bound holds for vectors of any length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from filmlake.session import checkpoint_dir
from filmlake.sources.tables import read_table

PIVOTS = 64
SEEDS = 2048
"""Vectors that give each query a first k-th best score to beat; pivots are the first of them."""
RING = 256
"""Indexed vectors per ring."""
QUERY_BLOCK = 4096
"""Queries sent to every task at once; more queries take more passes."""


@dataclass(frozen=True)
class Geometry:
    """What places vectors in the index: the pivots, the common length, and the dimension."""

    pivots: np.ndarray
    length2: float
    dimension: int


def scaled_integers(vectors: DataFrame, column: str, scale: int = 256) -> DataFrame:
    """(vec_id, v): vectors as arrays of floor(scale * component).

    Vectors that are null, hold a null or a component that is not finite, and
    rows without an id are left out. Exact repeats of a row count once.
    """
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.col(column).isNotNull() & F.col("vec_id").isNotNull() & ~bad).select("vec_id", whole.alias("v")).distinct()


def _matrix(values: pd.Series, dimension: int) -> np.ndarray:
    """Rows of equal dimension; a shorter vector's missing components are 0."""
    out = np.zeros((len(values), dimension))
    for row, value in zip(out, values, strict=True):
        row[: len(value)] = value
    return out


def _distances(points: np.ndarray, extra: np.ndarray, geometry: Geometry) -> np.ndarray:
    """Distances of lifted points to lifted pivots."""
    lift = np.sqrt(np.maximum(0, geometry.length2 - (geometry.pivots**2).sum(1)))
    squares = (points**2).sum(1)[:, None] + extra[:, None] ** 2 + geometry.length2 - 2 * (points @ geometry.pivots.T + np.outer(extra, lift))
    return np.sqrt(np.maximum(0, squares))


def build_index(vectors: DataFrame, geometry: Geometry) -> DataFrame:
    """(pivot, distance, vec_id, v) laid out by pivot and distance."""

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            points = _matrix(rows.v, geometry.dimension)
            away = _distances(points, np.sqrt(np.maximum(0, geometry.length2 - (points**2).sum(1))), geometry)
            yield rows.assign(pivot=away.argmin(1).astype("int32"), distance=away.min(1))[["pivot", "distance", "vec_id", "v"]]

    keyed = vectors.mapInPandas(key, "pivot int, distance double, vec_id long, v array<long>")
    return keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id")


class Best:
    """The k best (score, smaller id first) per query so far."""

    def __init__(self, ids: np.ndarray, k: int, floor: np.ndarray):
        self.query_ids, self.k, self.floor = ids, k, floor
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def bar(self) -> np.ndarray:
        """What a score must reach to matter."""
        return np.maximum(self.floor, self.scores[:, -1])

    def offer(self, which: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge scores (queries x vectors) of some queries."""
        scores = np.where(self.query_ids[which][:, None] == ids[None, :], -np.inf, scores)
        worth = scores.max(1) >= self.bar()[which]
        which, scores = which[worth], scores[worth]
        if not len(which):
            return
        all_scores = np.hstack([self.scores[which], scores])
        all_ids = np.hstack([self.ids[which], np.broadcast_to(ids, scores.shape)])
        order = np.lexsort((all_ids, -all_scores), axis=-1)[:, : self.k]
        self.scores[which] = np.take_along_axis(all_scores, order, 1)
        self.ids[which] = np.take_along_axis(all_ids, order, 1)


def _search(index: DataFrame, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, geometry: Geometry, k: int) -> DataFrame:
    """Each task's k best per query of one block, from the rings it holds."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(ids, k, floor)
        to_pivot = _distances(queries, np.zeros(len(queries)), geometry)
        reach = (queries**2).sum(1) + geometry.length2
        for rows in batches:
            pivot, distance = rows["pivot"].to_numpy(), rows["distance"].to_numpy()
            points, vec_ids = _matrix(rows.v, geometry.dimension), rows.vec_id.to_numpy()
            edges = np.flatnonzero(np.diff(pivot)) + 1
            starts = np.unique(np.concatenate([np.arange(0, len(rows), RING), edges]))
            ends = np.append(starts[1:], len(rows))
            from_pivot = to_pivot[:, pivot[starts]]
            gap = np.maximum(0, np.maximum(from_pivot - distance[ends - 1], distance[starts] - from_pivot))
            bound = (reach[:, None] - gap**2) / 2 + 1e-6 * reach[:, None]
            for ring in np.argsort(gap.sum(0), kind="stable"):
                which = np.flatnonzero(bound[:, ring] >= best.bar())
                if len(which):
                    part = slice(starts[ring], ends[ring])
                    best.offer(which, queries[which] @ points[part].T, vec_ids[part])
        row, place = np.nonzero(np.isfinite(best.scores))
        yield pd.DataFrame({"query_id": ids[row], "vec_id": best.ids[row, place], "score": best.scores[row, place].astype("int64")})

    return index.mapInPandas(search, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best vectors by inner product, ties to the smaller id.

    Both inputs hold (vec_id, v) with integer components. A vector never
    answers a query of its own id. With fewer than k vectors all are returned;
    without queries or vectors the result is empty. Scores are exact while
    they stay below 2**53.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    shape = vectors.agg(
        F.max(F.size("v")).alias("dimension"),
        F.max(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)).alias("length2"),
    ).first()
    n_queries = queries.count()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not shape.dimension or not n_queries:
        return empty
    dimension = max(shape.dimension, queries.agg(F.max(F.size("v"))).first()[0])
    seeds = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SEEDS).toPandas()
    seed_points, seed_ids = _matrix(seeds.v, dimension), seeds.vec_id.to_numpy()
    geometry = Geometry(np.unique(seed_points[: 4 * PIVOTS], axis=0)[:PIVOTS], float(shape.length2), dimension)
    index = build_index(vectors, geometry).checkpoint()
    blocks = math.ceil(n_queries / QUERY_BLOCK)
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toPandas().drop_duplicates("vec_id")
        points, ids = _matrix(rows.v, dimension), rows.vec_id.to_numpy()
        first = Best(ids, k, np.full(len(ids), -np.inf))
        first.offer(np.arange(len(ids)), points @ seed_points.T, seed_ids)
        part = _search(index, ids, points, first.scores[:, -1], geometry, k)
        found = part if found is None else found.unionByName(part)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k best partners of each embedding whose id is divisible by ``every``, among all embeddings."""
    checkpoint_dir(spark)
    vectors = scaled_integers(read_table(spark, root, "embeddings"), "embedding").checkpoint()
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)
