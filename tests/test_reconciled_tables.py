"""Unified films, artists, landing gaps and series against reference SQL and small made-up catalogues."""

import pytest
from pyspark.sql import functions as F

from filmlake import jobs
from filmlake.plans import analytics, artists, audit, matching
from filmlake.plans.reference import star_sql
from tests.compare import assert_same

JOBS = {
    "unified_films": matching.UNIFIED_FILMS_SQL,
    "request_landing_gaps": audit.REQUEST_LANDING_GAPS_SQL,
    "compare_films_series": analytics.COMPARE_FILMS_SERIES_SQL,
    "dim_artist": artists.DIM_ARTIST_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, root), root, star_sql(JOBS[name]))


def test_only_certain_pairs_are_merged(spark):
    # Made-up pairs: a plain one, one under two years, one with a rival, and two ids that pair both ways.
    pairs = [("tt1", 1, 1990), ("tt2", 2, 1990), ("tt2", 2, 1991), ("tt3", 3, 1990), ("tt3", 4, 1990), ("8", 7, 1990), ("7", 8, 1990)]
    found = spark.createDataFrame(pairs, "flat_id string, nested_id long, year int")
    ids = ["tt1", "1", "tt2", "2", "tt3", "3", "4", "7", "8", "9"]
    profile = spark.createDataFrame([(i, i, "Drama", 1990, 5.0, 0.0) for i in ids], "movie_id string, title string, genre string, year int, rating float, popularity double")
    credits = spark.createDataFrame([("tt1", "Ana Li"), ("1", "ana  li"), ("1", "Bo"), ("9", "Cy")], "movie_id string, artist string")
    rows = {r.movie_id: (r.merged_id, r.n_artists, r.ambiguous) for r in matching.unified_films(profile, credits, found).collect()}
    apart = {i: (None, 0, True) for i in ("tt3", "3", "4")}
    assert rows == {"1": ("tt1", 2, False), "2": ("tt2", 0, False), "7": ("8", 0, False), "9": (None, 1, False), **apart}


def test_every_credit_has_one_artist(spark, odd_root, tmp_path):
    jobs.dim_artist(spark, odd_root, str(tmp_path))
    links = spark.read.parquet(f"{tmp_path}/credit_artist")
    credits = jobs.dim_credit(spark, odd_root)
    assert links.count() == links.select("credit_id").distinct().count() == credits.join(links, "credit_id").count() == credits.count()
    known = spark.read.parquet(f"{tmp_path}/dim_artist").select(F.col("artist_id").alias("known"))
    assert links.join(known, F.col("artist_id") == F.col("known"), "left_anti").count() == 0
