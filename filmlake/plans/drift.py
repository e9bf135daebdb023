"""Drift of the star's measures between two published versions.

Each version stores a summary with its tables: per genre and measure the number
of values and evenly spaced quantiles. Two versions are compared through their
summaries alone, so an old version's films are never read again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.plans import publish, star
from filmlake.sources import commits

SUMMARY = "_summary"

POINTS = 400
"""Quantiles kept for each measure. Shares read off them are wrong by less than one in POINTS."""

THRESHOLD = 0.1


def summarise(profile: DataFrame) -> DataFrame:
    """(genre, measure, n, points): the distribution of each measure over films; nulls are left out.

    Popularity counts for films of the nested feed only, as the other has none.
    """
    values = {
        "rating": F.col("rating"),
        "year": F.col("year"),
        "n_credits": F.col("n_credits"),
        "popularity": F.when(F.col("source") == "nested", F.col("popularity")),
    }
    each = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in values.items()])
    places = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    return (
        profile.select("genre", F.inline(each)).where("value is not null").groupBy("genre", "measure")
        .agg(F.count("*").alias("n"), F.percentile_approx("value", places, 10000).alias("points"))
    )


def _share(points: Column, x: Column) -> Column:
    """Share of a summary's values that are not above ``x``."""
    return F.size(F.filter(points, lambda p: p <= x)) / F.lit(POINTS)


def compare(before: DataFrame, after: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per genre and measure, the largest difference between both versions' shares of values up to any x.

    It is 1 where only one version has values; above ``threshold`` the measure has drifted.
    """
    old, new = (df.select("genre", "measure", F.col("n").alias(f"n_{side}"), F.col("points").alias(side)) for df, side in ((before, "before"), (after, "after")))
    gaps = F.transform(F.array_distinct(F.concat("before", "after")), lambda x: F.abs(_share(F.col("before"), x) - _share(F.col("after"), x)))
    both = old.join(new, ["genre", "measure"], "full").withColumn("distance", F.coalesce(F.array_max(gaps), F.lit(1.0)))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_before", "n_after")]
    return both.select("genre", "measure", *counts, "distance", (F.col("distance") > threshold).alias("drifted"))


def publish_summarised(s: star.Star, target: str) -> str:
    """Publish the star together with the summary of its measures, read off the tables just written."""
    spark = s.flat.sparkSession
    version = publish.stage_tables(publish.star_tables(s), target)
    summarise(publish.profile_from_star(publish.read_version(spark, version))).write.parquet(os.path.join(version, SUMMARY))
    commits.commit(spark, target, version)
    return version


def report(spark: SparkSession, target: str, threshold: float = THRESHOLD) -> DataFrame:
    """Compare the current star with the version before it; a first version is compared with an empty one."""
    summaries = [commits.read_version_table(spark, version, SUMMARY) for version in commits.versions(spark, target)[-2:]]
    return compare(summaries[0] if len(summaries) > 1 else summaries[0].limit(0), summaries[-1], threshold)
