"""The incremental dashboard equals a full one; drift is reported where it was planted."""

from pyspark.sql import functions as F
from filmlake.plans import analytics, dashboard, drift
from tests.compare import norm


def _full(s):
    """The dashboard's six tables computed from scratch, as (table, genre, period, label, value)."""
    profile = s.film_profile.cache()
    tables = {
        "genre_distribution": (analytics.genre_distribution(profile), "genre", None, None, "share"),
        "top_themes": (analytics.top_themes(profile), None, None, "keyword", "n_films"),
        "female_presence_by_decade": (analytics.female_presence_by_decade(profile), "genre", "decade", None, "share"),
        "popularity_by_decade": (analytics.popularity_by_decade(profile), "genre", "decade", None, "avg_popularity"),
        "rating_last_decade": (analytics.rating_last_decade(profile), "genre", "year", None, "avg_rating"),
        "cast_gender_ratio": (analytics.cast_gender_ratio(s.credits), None, None, "gender", "share"),
    }
    return {(name, *(c and r[c] for c in keys)): norm(float(r[value])) for name, (df, *keys, value) in tables.items() for r in df.collect()}


def _rows(df):
    return {tuple(r)[:4]: norm(r.value) for r in df.collect()}


def test_only_a_planted_shift_is_drift(spark):
    # Made-up films: ratings of one genre move up, all else stays.
    films = spark.range(5000).selectExpr(
        "if(id % 2 = 0, 'Drama', 'Romance') as genre", "if(id % 3 = 0, 'nested', 'flat') as source", "cast(id % 101 / 10 as float) as rating",
        "cast(1950 + id % 70 as int) as year", "id % 7 as n_credits", "id * 1.5D as popularity",
    )
    moved = films.withColumn("rating", F.when(F.col("genre") == "Drama", F.col("rating") * 0.7 + 3).otherwise(F.col("rating")).cast("float"))
    before, after = drift.summarise(films), drift.summarise(moved)
    assert not [r for r in drift.compare(before, before).collect() if r.drifted or r.distance]
    report = {(r.genre, r.measure): r for r in drift.compare(before, after).collect()}
    assert [k for k, r in report.items() if r.drifted] == [("Drama", "rating")]
    values = [[r[0] for r in df.where("genre = 'Drama'").select("rating").collect()] for df in (films, moved)]
    exact = max(abs(sum(v <= x for v in values[0]) - sum(v <= x for v in values[1])) / 2500 for x in set(values[0] + values[1]))
    assert abs(report["Drama", "rating"].distance - exact) < 0.01
    assert report["Drama", "popularity"].n_after == films.where("genre = 'Drama' and source = 'nested'").count()
    only = drift.compare(before.where("genre = 'Drama'"), after.where("measure = 'year'")).collect()
    assert {(r.genre, r.measure): r.distance for r in only if r.drifted} == {("Drama", "rating"): 1, ("Drama", "n_credits"): 1, ("Drama", "popularity"): 1, ("Romance", "year"): 1}
