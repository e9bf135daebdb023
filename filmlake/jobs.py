"""Runnable jobs: each takes a SparkSession and the folder of input tables.

These are the entry points a scheduler or notebook calls. Each returns a lazy
DataFrame (or, for jobs that write, the written data read back), so callers
decide when to act on it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.parsing import path_date
from filmlake.plans import (
    analytics,
    approximate,
    artists,
    audit,
    conform,
    dashboard,
    drift,
    ingestion,
    landing,
    layers,
    learning,
    matching,
    incremental,
    network,
    publish,
    snapshots,
    star,
    trusted,
    validation,
)
from filmlake.operators import graph
from filmlake.session import checkpoint_dir, scratch_path, together, written
from filmlake.sources import commits, files, streams
from filmlake.streaming import feeds
from filmlake.sources.versioned import BucketedTable, VersionedTable
from filmlake.sources.tables import (
    FLAT_COLUMNS,
    CATALOGUE,
    CREDIT_ROWS,
    DETAILS,
    FEED_LINES,
    INGEST_REQUESTS,
    KEYWORD_ROWS,
    MOVIE_ROWS,
    SERIES_ROWS,
    read_table,
)


def load_star(spark: SparkSession, root: str) -> star.Star:
    """The star over the conformed movies export and the parsed JSON feed under ``root``."""
    flat = conform.conform_flat_feed(read_table(spark, root, MOVIE_ROWS))
    nested = trusted.trusted_nested(read_table(spark, root, FEED_LINES))
    return star.Star(flat, nested)


def _stored_star(spark: SparkSession, root: str) -> star.Star:
    """The star over both feeds, typed and parsed once for all tables that are built from them."""
    s = load_star(spark, root)
    return publish.snapshot_inputs(s.flat, s.nested)


def conform_flat_feed(spark: SparkSession, root: str) -> DataFrame:
    """Drama and Romance rows of the movies export, numeric fields typed leniently."""
    return conform.conform_flat_feed(read_table(spark, root, MOVIE_ROWS))


def dim_movie(spark: SparkSession, root: str) -> DataFrame:
    """Film dimension: one row per film id across both feeds."""
    return load_star(spark, root).dim_movie


def dim_year(spark: SparkSession, root: str) -> DataFrame:
    """Release-year dimension keyed by the year itself."""
    return load_star(spark, root).dim_year


def dim_credit(spark: SparkSession, root: str) -> DataFrame:
    """Credit dimension: one numbered row per film and artist name."""
    return load_star(spark, root).dim_credit


def fact_flat(spark: SparkSession, root: str) -> DataFrame:
    """Rating facts of the flat export, popularity stored as zero."""
    return load_star(spark, root).fact_flat


def fact_nested(spark: SparkSession, root: str) -> DataFrame:
    """Rating and popularity facts of the nested feed."""
    return load_star(spark, root).fact_nested


def fact_rating(spark: SparkSession, root: str) -> DataFrame:
    """The star's fact table over both feeds."""
    return load_star(spark, root).fact_rating


def film_profile(spark: SparkSession, root: str) -> DataFrame:
    """One analysis row per film of the star; the base of every dashboard table."""
    return load_star(spark, root).film_profile


def avg_rating_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per genre, each film once: the dashboard's headline comparison."""
    return analytics.avg_rating_by_genre(load_star(spark, root).film_profile)


def _profile(spark: SparkSession, root: str) -> DataFrame:
    return load_star(spark, root).film_profile


def genre_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number and share of films per genre."""
    return analytics.genre_distribution(_profile(spark, root))


def top_themes(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent keywords among Drama films."""
    return analytics.top_themes(_profile(spark, root), genre="Drama", k=10)


def top_themes_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent film keywords of each release decade."""
    return analytics.top_themes_by_decade(_profile(spark, root), k=5)


def female_presence_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Actress credits and their share per genre and decade from 1950."""
    return analytics.female_presence_by_decade(_profile(spark, root))


def popularity_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Mean popularity of nested-feed films per genre and decade."""
    return analytics.popularity_by_decade(_profile(spark, root))


def rating_last_decade(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean rating per genre over the latest ten years of the data."""
    return analytics.rating_last_decade(_profile(spark, root))


def cast_gender_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Credits, distinct artists and share of credits per gender label."""
    return analytics.cast_gender_ratio(load_star(spark, root).credits)


def volume_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Films released per genre and decade."""
    return analytics.volume_by_decade(_profile(spark, root))


def top_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    """The five best-rated films."""
    return analytics.top_rated_movies(_profile(spark, root), k=5)


def top_rated_genre_mix(spark: SparkSession, root: str) -> DataFrame:
    """Genre split of the five best-rated films."""
    return analytics.top_rated_genre_mix(analytics.top_rated_movies(_profile(spark, root), k=5))


def leading_genre_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """The genre with most films in each decade, ties kept."""
    return analytics.leading_genre_by_decade(analytics.volume_by_decade(_profile(spark, root)))


def cast_majority_by_film(spark: SparkSession, root: str) -> DataFrame:
    """Films with a mostly male, mostly female or level cast."""
    return analytics.cast_majority_by_film(_profile(spark, root))


def catalogue_size(spark: SparkSession, root: str) -> DataFrame:
    """Headline number of films, in total and per source feed."""
    return analytics.catalogue_size(load_star(spark, root).dim_movie)


def genre_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Films and mean rating by genre and decade with subtotals and a grand total."""
    return analytics.genre_rollup(_profile(spark, root))


def rating_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Per genre, yearly mean rating and its trailing five-year average."""
    return analytics.rating_moving_average(_profile(spark, root))


def genre_decade_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Films per decade with one column per main genre."""
    return analytics.genre_decade_pivot(_profile(spark, root))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Films per genre in half-point rating buckets."""
    return analytics.rating_histogram(_profile(spark, root))


def popularity_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The ten most popular nested-feed films of each release year."""
    return analytics.popularity_rank_by_year(_profile(spark, root), k=10)


def artist_filmography(spark: SparkSession, root: str) -> DataFrame:
    """Per artist: films, active years, genres and mean film rating."""
    s = load_star(spark, root)
    return analytics.artist_filmography(s.credits, s.film_profile)


def artist_age_at_release(spark: SparkSession, root: str) -> DataFrame:
    """Mean artist age at release per gender label and decade."""
    return analytics.artist_age_at_release(conform_flat_feed(spark, root))


def artist_career_span(spark: SparkSession, root: str) -> DataFrame:
    """Per artist: first and last credited year and the years between without a release."""
    s = load_star(spark, root)
    return analytics.artist_career_span(s.credits, s.film_profile)


def rating_vote_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Mean film rating per genre and decade, weighted by votes."""
    s = load_star(spark, root)
    return analytics.rating_vote_weighted(star.rated_films(s.fact_sources), s.dim_movie)


def compare_films_series(spark: SparkSession, root: str) -> DataFrame:
    """Films against series: titles, mean rating and cast make-up per genre and decade."""
    series = conform.conform_series_feed(read_table(spark, root, SERIES_ROWS)).select(*conform.CONFORMED_COLUMNS)
    no_feed = spark.createDataFrame([], trusted.TRUSTED_NESTED_SCHEMA)
    return analytics.compare_films_series(_profile(spark, root), star.Star(series, no_feed).film_profile)


def dim_artist(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the artist dimension, and the table that links each credit_id to its artist_id.

    They go to ``<out>/dim_artist`` and ``<out>/credit_artist``.
    """
    path = out or scratch_path(spark, "artists")
    s = load_star(spark, root)
    for name, table in zip(("dim_artist", "credit_artist"), artists.dim_artist(s.dim_credit, s.flat), strict=True):
        files.write_parquet(table, os.path.join(path, name))
    return files.read_parquet(spark, os.path.join(path, "dim_artist"))


# Ingestion: selection, enrichment and landing of the metadata service's films.


def _ingest_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, root, name)
        for name in (CATALOGUE, DETAILS, KEYWORD_ROWS, CREDIT_ROWS, INGEST_REQUESTS)
    }


def top_popular_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """The 200 most popular catalogue films of Drama and of Romance."""
    return ingestion.top_popular_per_genre(read_table(spark, root, CATALOGUE), ingestion.genre_codes(spark))


def enrich_movies(spark: SparkSession, root: str) -> DataFrame:
    """One nested film record per detailed film."""
    t = _ingest_tables(spark, root)
    return ingestion.enrich_movies(t[DETAILS], t[KEYWORD_ROWS], t[CREDIT_ROWS])


def reject_failed_lookups(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Catalogue films whose detail lookup failed, written to a rejects table."""
    t = _ingest_tables(spark, root)
    path = out or scratch_path(spark, "lookup_rejects")
    files.write_parquet(ingestion.reject_failed_lookups(t[CATALOGUE], t[DETAILS]), path)
    return files.read_parquet(spark, path)


def resolve_ingest_requests(spark: SparkSession, root: str) -> DataFrame:
    """Whether each ingestion request is served, its genre code, run date and prefix."""
    return ingestion.resolve_ingest_requests(read_table(spark, root, INGEST_REQUESTS))


def extract_genre_feed(spark: SparkSession, root: str, raw_root: str | None = None) -> DataFrame:
    """Land every served request's films as dated JSON batch files.

    Files go under ``raw_root`` (a new folder under the checkpoint folder by
    default); rejected films go to ``raw_root/_rejects``. Returns the landed
    records.
    """
    t = _ingest_tables(spark, root)
    raw_root = raw_root or scratch_path(spark, "raw-json")
    landed, rejected = _plan_feed(spark, t, t[INGEST_REQUESTS])
    checkpoint_dir(spark)
    landed = landed.checkpoint(eager=True)
    files.write_objects(ingestion.batch_files(landed), raw_root).write.format("noop").mode("overwrite").save()
    files.write_parquet(rejected, raw_root.rstrip("/") + "/_rejects")
    return landed.select("request_id", "batch_no", "position", "landing_key", "id", "title", "popularity")


def _plan_feed(spark: SparkSession, t: dict[str, DataFrame], requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    lookups = (t[name] for name in (CATALOGUE, DETAILS, KEYWORD_ROWS, CREDIT_ROWS))
    return ingestion.plan_genre_feed(requests, *lookups, ingestion.genre_codes(spark))


def _latest_landing(movies: DataFrame) -> str:
    return movies.select("file_path").distinct().select(F.max(path_date("file_path")).alias("d")).first()["d"].isoformat()


def land_csv_dated(spark: SparkSession, root: str, raw_root: str | None = None, run_date: str | None = None) -> DataFrame:
    """Land the movies and series exports as dated pipe-delimited CSV.

    The run date defaults to the latest landing date found in the movies
    export's own file paths.
    """
    movies = read_table(spark, root, MOVIE_ROWS)
    series = read_table(spark, root, SERIES_ROWS)
    if run_date is None:
        run_date = _latest_landing(movies)
    raw_root = raw_root or scratch_path(spark, "raw-csv")
    return landing.land_csv_dated(spark, {"Movies": movies, "Series": series}, raw_root, run_date)


# Raw to trusted.


def trusted_flat(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the movies export as the trusted flat Parquet table, replacing earlier output."""
    path = out or scratch_path(spark, "trusted_flat")
    files.write_parquet(trusted.trusted_flat(read_table(spark, root, MOVIE_ROWS)), path)
    return files.read_parquet(spark, path)


def trusted_nested(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the parsed JSON feed as the trusted nested table, partitioned by genre and date.

    Only partitions present in this run are replaced; rejected lines go to
    ``<out>/_quarantine``. Date parts read back as zero-padded strings.
    """
    path = out or scratch_path(spark, "trusted_nested")
    trusted.write_feed(read_table(spark, root, FEED_LINES), path)
    back = files.read_parquet(spark, path, trusted.TRUSTED_NESTED_SCHEMA)
    return back.select(*trusted.TRUSTED_NESTED_COLUMNS)


def feed_line_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed JSON lines that cannot be read as a batch, written to a quarantine table."""
    path = out or scratch_path(spark, "feed_quarantine")
    files.write_parquet(trusted.feed_line_rejects(read_table(spark, root, FEED_LINES)), path)
    return files.read_parquet(spark, path)


def partition_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten distinct genre and ingestion-date partitions of the trusted nested rows."""
    return trusted.partition_preview(trusted.trusted_nested(read_table(spark, root, FEED_LINES)), 10)


def audit_raw_batches(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per landed JSON file."""
    return audit.audit_raw_batches(read_table(spark, root, FEED_LINES))


def ingest_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per genre and ingestion day: files, lines, records, films and rejects."""
    return audit.ingest_run_summary(read_table(spark, root, FEED_LINES))


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per genre and month: the share of JSON files that landed after their folder date, and the delays."""
    return audit.late_landing_report(read_table(spark, root, FEED_LINES))


def request_landing_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Ingestion requests against landed files: runs that delivered nothing, and files nobody asked for."""
    return audit.request_landing_gaps(resolve_ingest_requests(spark, root), read_table(spark, root, FEED_LINES))


def series_conformed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the series export's Drama and Romance rows as a typed table."""
    path = out or scratch_path(spark, "series_conformed")
    files.write_parquet(conform.conform_series_feed(read_table(spark, root, SERIES_ROWS)), path)
    return files.read_parquet(spark, path)


def quarantine_bad_flat_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mark untypable movies-export rows; write clean and quarantined tables.

    Clean rows go to ``<out>/clean`` and quarantined rows with their reasons
    to ``<out>/quarantine``; the returned frame is every row with its verdict.
    """
    path = out or scratch_path(spark, "flat_screening")
    marked = conform.quarantine_flat_rows(read_table(spark, root, MOVIE_ROWS))
    files.write_parquet(marked, path + "/all")
    back = files.read_parquet(spark, path + "/all")
    files.write_parquet(back.where(~F.col("quarantined")).drop("reasons", "quarantined"), path + "/clean")
    files.write_parquet(back.where("quarantined"), path + "/quarantine")
    return back


# Per-day views of the nested feed.


def _nested(spark: SparkSession, root: str) -> DataFrame:
    return trusted.trusted_nested(read_table(spark, root, FEED_LINES))


def latest_film_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The most recent landed record of every nested-feed film."""
    return snapshots.latest_film_snapshot(_nested(spark, root))


def _merge_films(spark: SparkSession, root: str, table: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring the committed table up to date with all landed days; without new ones nothing is written."""
    checkpoint_dir(spark)
    store = VersionedTable(spark, table)
    merged = snapshots.merge_changed_films(store.current(), snapshots.daily_records(_nested(spark, root)), build)
    result = store.current() if merged is None else store.commit(merged, None)
    return result.drop(snapshots.DIGEST)


def merge_daily_snapshot(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert the ingestion days not yet merged, late ones included, into the current-films table.

    The table lives at ``table`` (a new folder by default) as committed
    versions, so a run after a stop resumes from the last one.
    """
    return _merge_films(spark, root, table or scratch_path(spark, "current_films"), snapshots.current_films)


def film_rating_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Versioned history of each film's title, release date and rating, maintained by merge."""
    return _merge_films(spark, root, table or scratch_path(spark, "rating_history"), snapshots.rating_history)


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Films added, removed, changed or unchanged between the two latest ingestion days."""
    return snapshots.snapshot_diff(snapshots.daily_records(_nested(spark, root)))


def films_in_both_genres(spark: SparkSession, root: str) -> DataFrame:
    """Nested-feed films fetched under both Drama and Romance."""
    return snapshots.films_in_both_genres(_nested(spark, root))


def flat_rating_changes(spark: SparkSession, root: str) -> DataFrame:
    """Flat-export films whose rating changed between landed files."""
    return snapshots.flat_rating_changes(conform_flat_feed(spark, root))


# Data-quality reports.


def check_key_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Null and repeated keys of the trusted and star tables."""
    s = load_star(spark, root)
    tables = {
        "trusted_flat": trusted.trusted_flat(read_table(spark, root, MOVIE_ROWS)),
        "trusted_nested": s.nested,
        "dim_movie": s.dim_movie,
        "dim_year": s.dim_year,
        "dim_credit": s.dim_credit,
        "fact_rating": s.fact_rating,
    }
    return validation.check_key_integrity(tables)


def check_schema_compatibility(spark: SparkSession, root: str) -> DataFrame:
    """The trusted flat table against the typed schema the star needs."""
    return validation.check_schema_compatibility(trusted.trusted_flat(read_table(spark, root, MOVIE_ROWS)))


def check_layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows lost, added or unparseable between the raw and the written trusted tables."""
    movies = read_table(spark, root, MOVIE_ROWS)
    feed = read_table(spark, root, FEED_LINES)
    flat_back = trusted_flat(spark, root)
    nested_back = trusted_nested(spark, root)
    unparseable = trusted.feed_line_rejects(feed).agg(F.count("*").alias("n_unparseable"))
    record_columns = [c for c in trusted.TRUSTED_NESTED_COLUMNS if not c.startswith("ingest_")]
    return validation.check_layer_reconciliation(
        movies, flat_back, feed, trusted.trusted_nested(feed), unparseable, nested_back,
        FLAT_COLUMNS, record_columns,
    )


def check_referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys without a dimension row and dimension rows no fact uses."""
    s = load_star(spark, root)
    credits = s.dim_credit
    fact = expand_to_credits_for(s, credits)
    return validation.check_referential_integrity(fact, s.dim_movie, credits, s.dim_year)


def expand_to_credits_for(s: star.Star, credits: DataFrame) -> DataFrame:
    return star.expand_to_credits(s.fact_keys, credits)


def check_fact_grain(spark: SparkSession, root: str) -> DataFrame:
    """Films whose fact rows repeat a key, span several years or disagree on measures."""
    return validation.check_fact_grain(load_star(spark, root).fact_rating)


def profile_distribution(spark: SparkSession, root: str, table: str = "fact_rating") -> DataFrame:
    """Nulls, distinct values, minimum and maximum per column of a star table."""
    return validation.profile_distribution(getattr(load_star(spark, root), table))


# The co-star graph.


def co_star_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the co-star graph."""
    return network.co_star_components(load_star(spark, root).credits)


def co_star_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of artists who mostly work with each other."""
    return network.co_star_communities(load_star(spark, root).credits)


def degrees_from_artist(spark: SparkSession, root: str) -> DataFrame:
    """Co-star hops from the most credited artist to every reachable artist."""
    return network.degrees_from_artist(load_star(spark, root).credits)


def co_star_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The twenty artist pairs credited together in most films."""
    return network.co_star_pairs(load_star(spark, root).credits, k=20)


# Sketches, sampling and similarity.


def approx_distinct_artists_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct credited artists per release decade."""
    s = load_star(spark, root)
    return approximate.approx_distinct_artists_by_decade(s.credits, s.film_profile)


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate rating quartiles per genre."""
    return approximate.approx_rating_quantiles(_profile(spark, root))


def approx_top_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Keywords held by at least half a percent of films, with film counts."""
    return approximate.frequent_keywords(load_star(spark, root).dim_movie, 0.005)


def sample_films_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent sample of the films of every genre."""
    return approximate.sample_by_genre(_profile(spark, root), 0.01, seed=42)


def similar_films(spark: SparkSession, root: str) -> DataFrame:
    """Film pairs with strongly overlapping keyword sets."""
    return approximate.similar_films(load_star(spark, root).dim_movie)


# Models.


def predict_rating(spark: SparkSession, root: str) -> DataFrame:
    """Predicted rating of every film from its other attributes."""
    return learning.predict_rating(_profile(spark, root))


def classify_genre_from_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Drama or Romance predicted from keywords for every such nested film."""
    return learning.classify_genre_from_keywords(load_star(spark, root).dim_movie)


def keyword_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topic mixture of every film with keywords."""
    return learning.keyword_topics(load_star(spark, root).dim_movie)


def film_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every film by rating, popularity, year and cast make-up."""
    return learning.film_clusters(_profile(spark, root))


# Streaming jobs: each processes what has landed, then stops; rerunning resumes.


def _stream_dirs(spark: SparkSession, name: str, state: str | None) -> str:
    return state or scratch_path(spark, name)


def stream_trusted_nested(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Convert landed JSON lines into the trusted nested table as they arrive."""
    base = _stream_dirs(spark, "stream_trusted", state)
    lines = streams.stream_table(spark, root, FEED_LINES)
    feeds.stream_trusted_nested(lines, base + "/table", base + "/quarantine", base + "/_checkpoint")
    return feeds.read_streamed_trusted(spark, base + "/table")


def stream_daily_ingest_counts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Running record, film and late-record counts per genre and ingestion day."""
    base = _stream_dirs(spark, "stream_counts", state)
    lines = streams.stream_table(spark, root, FEED_LINES)
    feeds.run_available(lines.writeStream.foreachBatch(feeds.daily_counts_sink(base + "/state")), base + "/_checkpoint")
    return feeds.daily_counts(spark, base + "/state")


def stream_latest_film_state(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The latest record of every nested film, kept up to date as files land."""
    base = _stream_dirs(spark, "stream_latest", state)
    lines = streams.stream_table(spark, root, FEED_LINES)
    feeds.run_available(lines.writeStream.foreachBatch(feeds.latest_state_sink(base + "/state")), base + "/_checkpoint")
    return BucketedTable(spark, base + "/state", "id").current()


def stream_popularity_jumps(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Films whose popularity rises by half or more from one ingest date to the next."""
    base = _stream_dirs(spark, "stream_jumps", state)
    lines = streams.stream_table(spark, root, FEED_LINES)
    feeds.run_available(lines.writeStream.foreachBatch(feeds.jumps_sink(base + "/state")), base + "/_checkpoint")
    return BucketedTable(spark, base + "/state/jumps", "id").current()


def stream_request_dedup(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Ingestion requests without a same-genre request in the hour before."""
    base = _stream_dirs(spark, "stream_dedup", state)
    requests = streams.stream_table(spark, root, INGEST_REQUESTS)
    feeds.run_available(requests.writeStream.foreachBatch(feeds.dedup_sink(base)), base + "/_checkpoint")
    return feeds.kept_requests(spark, base)


def stream_files_to_star(spark: SparkSession, root: str, landing_root: str, state: str | None = None) -> DataFrame:
    """Take in the JSON files that have appeared below ``landing_root`` and keep the star current from them.

    The movies export under ``root`` is in the star from the start. Records,
    unreadable lines, progress and the star are kept under ``state``. Returns
    the film profile of the current star.
    """
    base = _stream_dirs(spark, "stream_star", state)
    checkpoint_dir(spark)
    flat = written(conform_flat_feed(spark, root).select(*star.FLAT_STAR_COLUMNS), "flat")
    if commits.current_version(spark, base + "/star") is None:
        incremental.refresh_star(flat, feeds.read_streamed_trusted(spark, base + "/trusted"), base + "/star")
    lines = streams.stream_json_files(spark, landing_root)
    feeds.run_available(lines.writeStream.foreachBatch(feeds.star_sink(flat, base)), base + "/_checkpoint")
    return publish.profile_from_star(publish.read_star_tables(spark, base + "/star"))


# Reconciliation reports.


def credit_gender_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Credits whose source rows disagree on the gender label, with the label kept."""
    s = load_star(spark, root)
    return matching.credit_gender_conflicts(star.credit_candidates(s.flat, s.nested))


def artist_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Artist names that differ only in case, spacing or Unicode form."""
    return matching.artist_name_variants(load_star(spark, root).credits)


def cross_feed_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Flat and nested films that are probably the same film under different ids."""
    s = load_star(spark, root)
    return matching.cross_feed_duplicates(s.flat, s.nested)


def unified_films(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one catalogue of both feeds' films, in which a film that both hold appears once."""
    path = out or scratch_path(spark, "unified_films")
    s = load_star(spark, root)
    pairs = matching.cross_feed_duplicates(s.flat, s.nested)
    files.write_parquet(matching.unified_films(s.film_profile, s.credits, pairs), path)
    return files.read_parquet(spark, path)


def keyword_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """The twenty keyword pairs found together in most films."""
    movies = load_star(spark, root).dim_movie.where(F.col("movie_id").isNotNull())
    pairs = movies.select("movie_id", F.explode(F.array_distinct("keywords")).alias("artist"))
    top = graph.top_pairs(graph.memberships(pairs), 20)
    return top.select("rank", F.col("artist_a").alias("keyword_a"), F.col("artist_b").alias("keyword_b"), "n_films")


# Publishing, catalog and incremental maintenance.


def publish_star(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the four star tables from one stored copy of the trusted inputs and publish them together.

    The trusted inputs are the conformed movies export (with its landing
    paths) and the trusted nested table written from the JSON feed.
    """
    base = target or scratch_path(spark, "refined")
    nested_path = base + "/_trusted_nested"
    checkpoint_dir(spark)
    parts, _ = together(
        lambda: publish.stored_flat(read_table(spark, root, MOVIE_ROWS)), lambda: trusted_nested(spark, root, nested_path)
    )
    nested_rows = files.read_parquet(spark, nested_path, trusted.TRUSTED_NESTED_SCHEMA)
    publish.write_star(publish.star_of_parts(*parts, nested_rows), base + "/star")
    return publish.published_counts(spark, base + "/star")


def publish_checked_star(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the star if its keys are unique and its references hold; otherwise the previous one stays.

    Returns one row for each check with its failures and whether the new star was published.
    """
    return publish.publish_checked(publish.star_tables(_stored_star(spark, root)), target or scratch_path(spark, "checked_star"))


def ingest_to_star(spark: SparkSession, root: str, lake: str | None = None, run_date: str | None = None) -> DataFrame:
    """Take the movies export and all ingestion requests from landing to the published star.

    Every layer reads only the files that the one before has written under
    ``lake``: raw files under ``Raw``, both trusted tables under ``Trusted``
    and the star under ``Refined``. Films whose lookup failed go to
    ``Rejects``. Returns the film profile of the new star. A repeated run, or
    one with another ``run_date``, gives the same rows.
    """
    lake = lake or scratch_path(spark, "lake")
    t = _ingest_tables(spark, root)
    movies = read_table(spark, root, MOVIE_ROWS)
    landed, rejected = _plan_feed(spark, t, ingestion.one_request_a_day(t[INGEST_REQUESTS]))
    checkpoint_dir(spark)
    export, *_ = together(
        lambda: layers.land_export(movies, lake, run_date or _latest_landing(movies)),
        lambda: layers.land_batches(landed, lake),
        lambda: files.write_parquet(rejected, os.path.join(lake, "Rejects")),
    )
    flat, nested = layers.build_trusted(spark, lake, export)
    target = os.path.join(lake, "Refined")
    publish.write_star(publish.star_of_parts(*publish.stored_flat(flat), nested), target)
    return publish.profile_from_star(publish.read_star_tables(spark, target))


def dashboard_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the star, then recompute and store every dashboard table from it."""
    base = target or scratch_path(spark, "dashboard")
    publish_star(spark, root, base)
    return publish.refresh_dashboard(spark, base + "/star", base + "/dashboard")


def catalog_register(spark: SparkSession, root: str, target: str | None = None, database: str = "filmlake") -> DataFrame:
    """Register the trusted and star tables under ``target`` as named tables, partitions included.

    Tables that are not there yet are written first; existing ones are registered as they are.
    """
    base = target or scratch_path(spark, "catalog")
    checkpoint_dir(spark)
    missing = []
    if commits.current_version(spark, base + "/star") is None:
        missing.append(lambda: publish_star(spark, root, base))
    if not files.is_written(spark, base + "/trusted_flat"):
        missing.append(lambda: trusted_flat(spark, root, base + "/trusted_flat"))
    if missing:
        together(*missing)
    star_version = commits.current_version(spark, base + "/star")
    locations = {
        "trusted_flat": base + "/trusted_flat",
        "trusted_nested": base + "/_trusted_nested",
        **{t: os.path.join(star_version, t) for t in publish.STAR_TABLES},
    }
    return publish.register_tables(spark, locations, database, base + "/_database", root)


def sql_over_lake(spark: SparkSession, root: str, sql: str | None = None, database: str = "filmlake") -> DataFrame:
    """Answer SQL over the lake's registered tables (default: films and mean rating by genre and decade).

    Only the first statement over an input folder registers them; later ones just read.
    """
    if not publish.is_registered(spark, database, root):
        catalog_register(spark, root, database=database)
    return spark.sql((sql or publish.DEFAULT_LAKE_SQL).format(db=database))


def trusted_nested_incremental(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Convert only landed files not yet converted; returns the visible trusted table."""
    path = table or scratch_path(spark, "trusted_nested_incremental")
    checkpoint_dir(spark)
    incremental.convert_new_files(read_table(spark, root, FEED_LINES), path)
    return incremental.read_converted(spark, path)


def publish_star_incremental(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Refresh the published star with trusted rows not yet applied (publishing it first if absent)."""
    base = target or scratch_path(spark, "refined_incremental")
    s = _stored_star(spark, root)
    incremental.refresh_star(s.flat, s.nested, base)
    return publish.published_counts(spark, base)


def dashboard_incremental(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Refresh the published star, then the stored dashboard from the films that changed."""
    base = target or scratch_path(spark, "dashboard_incremental")
    s = _stored_star(spark, root)
    incremental.refresh_star(s.flat, s.nested, base + "/star")
    return dashboard.refresh(spark, base + "/star", base + "/dashboard")


def star_drift_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the star with a summary of its measures and compare it with the version before."""
    base = target or scratch_path(spark, "summarised_star")
    drift.publish_summarised(_stored_star(spark, root), base)
    return drift.report(spark, base)


def artist_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Centrality of every artist in the co-star graph by PageRank."""
    return network.artist_pagerank(load_star(spark, root).credits)
