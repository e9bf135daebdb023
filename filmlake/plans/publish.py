"""Publishing the refined star and the dashboard tables, and the lake catalog.

The four star tables are built from one stored snapshot of the trusted
inputs and written together as one committed version, so readers switch from
the old star to the new one at once and a failed publish changes nothing.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.plans import analytics, conform, star, validation
from filmlake.session import scratch_path, together, written
from filmlake.sources import commits, files

PROFILE = "film_profile"

STAR_TABLES = ["dim_movie", "dim_year", "dim_credit", "fact_rating"]


def snapshot_inputs(flat: DataFrame, nested: DataFrame) -> star.Star:
    """Freeze both trusted inputs so all four tables see the same rows.

    They are stored by column, so that each table reads only what it needs.
    """
    return star.Star(written(flat.select(*star.FLAT_STAR_COLUMNS), "flat"), written(nested, "nested")).with_stored_films()


def stored_flat(movie_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(films, artists): what the export says of films and of their artists, read once and stored apart.

    Its rows repeat a film for every artist, so numbers are typed only after
    the repeats are gone.
    """
    films, artists = star.FLAT_FILM_COLUMNS, star.FLAT_ARTIST_COLUMNS
    served = movie_rows.where(F.col("genero").isin(*conform.STAR_GENRES))
    apart = served.groupingSets([[F.col(c) for c in part] for part in (films, artists)], *[F.col(c) for c in star.FLAT_STAR_COLUMNS])
    rows = apart.agg(F.when(F.grouping("nomeArtista") == 1, "films").otherwise("artists").alias("part"))
    path = scratch_path(movie_rows.sparkSession, "flat")
    rows.write.partitionBy("part").parquet(path)
    stored = movie_rows.sparkSession.read.schema(rows.schema).parquet(path)
    return conform.typed(stored.where("part = 'films'"), films), stored.where("part = 'artists'").select(*artists)


def star_of_parts(films: DataFrame, artists: DataFrame, nested: DataFrame) -> star.Star:
    """The star over both parts of the stored export and the stored nested feed."""
    s = star.Star(artists, nested)
    s.flat_films, s.flat_artists = films, artists
    return s


def write_star(s: star.Star, target: str) -> str:
    """Write the four tables as a new version and commit it."""
    spark = s.flat.sparkSession
    version = commits.new_version(spark, target)
    together(lambda: s.dim_credit, *[partial(_write_star_table, s, name, version) for name in ("dim_movie", "dim_year")])
    together(*[partial(_write_star_table, s, name, version) for name in ("fact_rating", "dim_credit")])
    commits.commit(spark, target, version)
    return version


def _write_star_table(s: star.Star, name: str, version: str) -> None:
    files.write_parquet(getattr(s, name), os.path.join(version, name))


def star_tables(s: star.Star) -> dict[str, DataFrame]:
    return {name: getattr(s, name) for name in STAR_TABLES}


def read_version(spark: SparkSession, version: str) -> dict[str, DataFrame]:
    """The four tables of a version, committed or only staged."""
    return {name: commits.read_version_table(spark, version, name) for name in STAR_TABLES}


def stage_tables(tables: dict[str, DataFrame], target: str) -> str:
    """Write tables as a new version that no reader sees before it is committed."""
    spark = next(iter(tables.values())).sparkSession
    version = commits.new_version(spark, target)
    _write_tables(tables, version)
    return version


def _write_tables(tables: dict[str, DataFrame], version: str) -> None:
    together(*[partial(files.write_parquet, df, os.path.join(version, name)) for name, df in tables.items()])


def check_star(tables: dict[str, DataFrame]) -> DataFrame:
    """(check, n_failures) of a star: repeated keys of each table and orphans of each relation."""
    keys = validation.check_key_integrity(tables).select("check", F.col("n_repeated_keys").alias("n_failures"))
    relations = validation.check_referential_integrity(*(tables[t] for t in ("fact_rating", "dim_movie", "dim_credit", "dim_year")))
    return keys.unionByName(relations.select(F.col("relation").alias("check"), F.col("n_orphans").alias("n_failures")))


def publish_checked(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Stage the star tables, check what was written and commit it only if nothing fails.

    Returns (check, n_failures, passed, published), a row for each check.
    After a failure, readers keep the version they had.
    """
    spark = next(iter(tables.values())).sparkSession
    version = stage_tables(tables, target)
    report = [(r["check"], r["n_failures"], r["n_failures"] == 0) for r in check_star(read_version(spark, version)).collect()]
    published = all(passed for _, _, passed in report)
    if published:
        commits.commit(spark, target, version)
    rows = [(*row, published) for row in report]
    return spark.createDataFrame(rows, "check string, n_failures long, passed boolean, published boolean")


def published_counts(spark: SparkSession, target: str) -> DataFrame:
    """(table_name, n_rows) of the current star, read back from storage."""
    version = commits.current_version(spark, target)
    parts = [
        commits.read_version_table(spark, version, t).agg(F.count("*").alias("n_rows")).select(
            F.lit(t).alias("table_name"), "n_rows"
        )
        for t in STAR_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_star_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    return read_version(spark, commits.current_version(spark, target))


def profile_from_star(tables: dict[str, DataFrame]) -> DataFrame:
    """The film profile derived from published star tables alone."""
    keys = tables["fact_rating"].select("movie_id", "year_id", "rating", "popularity").dropDuplicates(
        ["movie_id", "year_id"]
    )
    return star.film_profile(keys, tables["dim_movie"], tables["dim_credit"].drop("credit_id"))


def dashboard_tables(tables: dict[str, DataFrame], profile: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard table, computed from the published star and the stored profile of its films."""
    volume = analytics.volume_by_decade(profile)
    top = analytics.top_rated_movies(profile)
    return {
        PROFILE: profile,
        "genre_distribution": analytics.genre_distribution(profile),
        "top_themes": analytics.top_themes(profile),
        "female_presence_by_decade": analytics.female_presence_by_decade(profile),
        "popularity_by_decade": analytics.popularity_by_decade(profile),
        "rating_last_decade": analytics.rating_last_decade(profile),
        "cast_gender_ratio": analytics.cast_gender_ratio(tables["dim_credit"]),
        "avg_rating_by_genre": analytics.avg_rating_by_genre(profile),
        "volume_by_decade": volume,
        "top_rated_movies": top,
        "top_rated_genre_mix": analytics.top_rated_genre_mix(top),
        "leading_genre_by_decade": analytics.leading_genre_by_decade(volume),
        "cast_majority_by_film": analytics.cast_majority_by_film(profile),
        "catalogue_size": analytics.catalogue_size(tables["dim_movie"]),
    }


def refresh_dashboard(spark: SparkSession, star_target: str, target: str) -> DataFrame:
    """Recompute and store every dashboard table as one committed version."""
    tables = read_star_tables(spark, star_target)
    version = commits.new_version(spark, target)
    profile_from_star(tables).write.mode("overwrite").parquet(os.path.join(version, PROFILE))
    built = dashboard_tables(tables, commits.read_version_table(spark, version, PROFILE))
    _write_tables({name: df for name, df in built.items() if name != PROFILE}, version)
    commits.commit(spark, target, version)
    parts = [
        commits.read_version_table(spark, version, n).agg(F.count("*").alias("n_rows")).select(
            F.lit(n).alias("table_name"), "n_rows"
        )
        for n in built
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# The catalog.

TABLE_SCHEMAS = {
    "trusted_flat": "id string, tituloPincipal string, anoLancamento string, tempoMinutos string, genero string, "
    "notaMedia string, numeroVotos string, generoArtista string, nomeArtista string, anoNascimento string, "
    "anoFalecimento string",
    "trusted_nested": "id bigint, title string, release_date string, popularity double, vote_average double, "
    "vote_count bigint, genres array<string>, keywords array<string>, "
    "cast array<struct<name:string,character:string,gender:bigint>>, file_path string, "
    "genre_main string, ingest_year string, ingest_month string, ingest_day string",
    "dim_movie": "movie_id string, title string, keyword string, genre string, keywords array<string>, source string",
    "dim_year": "year int, year_id bigint",
    "dim_credit": "movie_id string, artist string, gender string, credit_id bigint",
    "fact_rating": "movie_id string, rating float, popularity double, credit_id bigint, year_id bigint",
}
PARTITIONS = {"trusted_nested": ["genre_main", "ingest_year", "ingest_month", "ingest_day"]}


INPUTS = "filmlake.inputs"
"""Table property that names the input folder a registered table was built from."""


def is_registered(spark: SparkSession, database: str, inputs: str) -> bool:
    """Whether the database holds every table of the lake, built from the folder ``inputs``."""
    for name in TABLE_SCHEMAS:
        if not spark.catalog.tableExists(f"{database}.{name}"):
            return False
        if spark.sql(f"SHOW TBLPROPERTIES {database}.{name} ('{INPUTS}')").first()["value"] != inputs:
            return False
    return True


def register_tables(spark: SparkSession, locations: dict[str, str], database: str, db_location: str, inputs: str) -> DataFrame:
    """Register each table over its stored data; recover partitions of partitioned ones.

    Returns one row per registered column with its type and partition flag.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{db_location}'")
    for name, path in locations.items():
        schema = TABLE_SCHEMAS[name].replace("cast array", "`cast` array")
        parts = PARTITIONS.get(name)
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        partitioned = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
        spark.sql(f"CREATE TABLE {database}.{name} ({schema}) USING parquet{partitioned} LOCATION '{path}' TBLPROPERTIES ('{INPUTS}'='{inputs}')")
        if parts:
            spark.catalog.recoverPartitions(f"{database}.{name}")
    rows = [
        (name, c.name, c.dataType, bool(c.isPartition))
        for name in locations
        for c in spark.catalog.listColumns(name, database)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, is_partition boolean")


DEFAULT_LAKE_SQL = """
SELECT m.genre, y.year - y.year % 10 AS decade, count(DISTINCT f.movie_id) AS n_films,
       avg(f.rating) AS avg_film_rating
FROM (SELECT DISTINCT movie_id, year_id, rating FROM {db}.fact_rating) f
JOIN {db}.dim_movie m ON m.movie_id = f.movie_id
LEFT JOIN {db}.dim_year y ON y.year_id = f.year_id
GROUP BY m.genre, y.year - y.year % 10
"""
