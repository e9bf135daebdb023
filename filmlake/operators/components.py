"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.session import checkpoint_dir


def _pull_to_minimum(links: DataFrame, low: DataFrame) -> DataFrame:
    """Replace each link (a, b) by (b, m), m being the smallest node that ``low`` gives for a."""
    return links.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _unsettled(links: DataFrame) -> bool:
    """Whether a node with a smaller neighbour has other neighbours too; if none has, each component is a star."""
    nodes = _both_ways(links).groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    return nodes.agg(F.count_if(F.expr("m < a and n > 1"))).first()[0] > 0


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node, itself included.

    ``links`` has two columns of one ordered type, in any direction; repeats,
    links of a node to itself and nulls are harmless. A node without links to
    another does not appear.

    Each round hangs every node's larger neighbours, then its smaller ones,
    under the smallest node in sight. Long chains fold up instead of being
    walked hop by hop, so rounds grow with the logarithm of a component's
    size, and links that already form stars need none. A node with very many
    links is combined before each shuffle and its join can be split. Every
    round is checkpointed.
    """
    checkpoint_dir(links.sparkSession)
    left, right = links.columns[:2]
    a, b = F.greatest(left, right).alias("a"), F.least(left, right).alias("b")
    links = links.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).select(a, b).distinct().checkpoint()
    while _unsettled(links):
        both = _both_ways(links)
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _pull_to_minimum(both.where("b > a"), low).where("a <> b").distinct().checkpoint()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = _pull_to_minimum(large, low).where("a <> b").unionByName(low.withColumnRenamed("m", "b"))
        links = small.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
