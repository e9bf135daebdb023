"""Dashboard tables kept up to date from the films that changed.

What the dashboard shows are counts and means over films. Their counts and sums
are stored; a refresh takes the changed films' old contributions out and puts
their new ones in. Sums are decimals, so taking out what was put in leaves
exactly nothing. The stored state names the star version it belongs to, and both
are committed together, so a stopped refresh can simply run again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake import MISSING_LABEL
from filmlake.plans import incremental, publish
from filmlake.plans.analytics import keyword_films
from filmlake.session import written
from filmlake.sources import commits
from filmlake.sources.versioned import VersionedTable

KEYS = ["table_name", "genre", "period", "label"]

YEARS = "_years"
"""Films per release year; not shown, but the latest year bounds the rating table."""


def contributions(films: DataFrame, credits: DataFrame) -> DataFrame:
    """(table_name, genre, period, label, n, total): what films and their credits add to each table's figures."""

    def part(df: DataFrame, table: str, n: Column | None = None, total: str | None = None, **keys: str) -> DataFrame:
        columns = [F.col(keys[k]).cast(t).alias(k) if k in keys else F.lit(None).cast(t).alias(k) for k, t in (("genre", "string"), ("period", "int"), ("label", "string"))]
        sums = [(F.lit(1) if n is None else n).cast("long").alias("n"), (F.col(total) if total else F.lit(0)).cast("decimal(38,18)").alias("total")]
        return df.select(F.lit(table).alias("table_name"), *columns, *sums)

    dated = films.where("year is not null")
    parts = [
        part(films, "genre_distribution", genre="genre"),
        part(keyword_films(films.where("genre = 'Drama'")), "top_themes", label="keyword"),
        part(films.where("year >= 1950"), "female_presence_by_decade", F.col("n_female"), "n_credits", genre="genre", period="decade"),
        part(dated.where("source = 'nested' and popularity is not null"), "popularity_by_decade", total="popularity", genre="genre", period="decade"),
        part(dated.where("rating is not null"), "rating_last_decade", total="rating", genre="genre", period="year"),
        part(dated, YEARS, period="year"),
        part(credits.fillna(MISSING_LABEL, "gender"), "cast_gender_ratio", label="gender"),
    ]
    rows = parts[0]
    for each in parts[1:]:
        rows = rows.unionByName(each)
    return _added(rows)


def _added(rows: DataFrame) -> DataFrame:
    sums = rows.groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,18)").alias("total"))
    return sums.where("n != 0 or total != 0")


def _films(spark: SparkSession, version: str, only: DataFrame | None = None) -> DataFrame:
    """Contributions of a star version's films, or of those in ``only`` (column movie_id)."""
    tables = {name: commits.read_version_table(spark, version, name) for name in ("dim_movie", "dim_credit", "fact_rating")}
    if only is not None:
        tables = {name: df.join(only, "movie_id", "left_semi") for name, df in tables.items()}
    return contributions(written(publish.profile_from_star(tables), "films"), tables["dim_credit"])


def refresh(spark: SparkSession, star_target: str, target: str) -> DataFrame:
    """Bring the stored figures up to the current star and return the dashboard.

    The star must be one that :func:`incremental.refresh_star` keeps, as its
    versions tell which films changed. Without a new version nothing is written.
    """
    store = VersionedTable(spark, target)
    current, applied = os.path.basename(commits.current_version(spark, star_target)), store.watermark()
    new = os.path.join(star_target, current)
    if applied is None:
        store.commit(_films(spark, new), current)
    elif applied != current:
        old = os.path.join(star_target, applied)
        changed = incremental.changed_films(*(commits.read_version_table(spark, v, incremental.INPUTS_TABLE) for v in (old, new))).checkpoint()
        gone = _films(spark, old, changed).withColumns({"n": -F.col("n"), "total": -F.col("total")})
        store.commit(_added(store.current().unionByName(gone).unionByName(_films(spark, new, changed))), current)
    return shown(store.current())


def shown(figures: DataFrame, themes: int = 10, years: int = 10) -> DataFrame:
    """(table_name, genre, period, label, value): the dashboard's rows from the stored figures."""
    total = F.sum("n").over(Window.partitionBy("table_name"))
    share = F.col("n") / total
    mean = F.col("total").cast("double") / F.col("n")
    latest = figures.where(F.col("table_name") == YEARS).select(F.max("period")).scalar()

    def rows(table: str, value: Column) -> DataFrame:
        return figures.where(F.col("table_name") == table).select(*KEYS, value.cast("double").alias("value"))

    women = F.col("n") / F.when(F.col("total") > 0, F.col("total").cast("double"))
    parts = [
        rows("genre_distribution", share),
        rows("top_themes", F.col("n")).orderBy(F.desc("value"), "label").limit(themes),
        rows("female_presence_by_decade", women).where("value is not null"),
        rows("popularity_by_decade", mean),
        rows("rating_last_decade", mean).where(F.col("period") > latest - years),
        rows("cast_gender_ratio", share),
    ]
    out = parts[0]
    for each in parts[1:]:
        out = out.unionByName(each)
    return out
