"""Sketch and sampling jobs within their stated error bounds, checked exactly."""

import math

from filmlake import jobs
from filmlake.plans.reference import star_sql
from tests.compare import duck

def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_distinct_artist_estimates_within_bounds(spark, sf001):
    sql = star_sql(
        "select p.decade, count(distinct c.artist) from credits c join film_profile p on p.movie_id = c.movie_id "
        "where p.year is not null group by p.decade"
    )
    want = dict(duck(sf001).execute(sql).fetchall())
    got = {r.decade: r.n_artists_est for r in jobs.approx_distinct_artists_by_decade(spark, sf001).collect()}
    assert set(got) == set(want)
    for d, exact in want.items():
        assert abs(got[d] - exact) <= (5 if exact < 100 else 0.05 * exact)


def test_quartiles_are_occurring_values_of_the_right_rank(spark, sf001):
    rows = duck(sf001).execute(star_sql("select genre, rating::double from film_profile where rating is not null")).fetchall()
    by_genre = {}
    for g, r in rows:
        by_genre.setdefault(g, []).append(r)
    got = {r.genre: r for r in jobs.approx_rating_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_genre)
    for g, values in by_genre.items():
        values.sort()
        n = len(values)
        assert got[g].n_rated == n
        for q, v in ((0.25, got[g].p25), (0.5, got[g].p50), (0.75, got[g].p75)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            target = math.ceil(q * n)
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_frequent_keywords_meet_thresholds(spark, sf001):
    con = duck(sf001)
    n = con.execute(star_sql("select count(*) from dim_movie where movie_id is not null")).fetchall()[0][0]
    true = dict(
        con.execute(
            star_sql(
                "select k, count(*) from (select distinct movie_id, unnest(keywords) as k from dim_movie "
                "where movie_id is not null) where k is not null group by k"
            )
        ).fetchall()
    )
    got = {r.keyword: r.n_films_est for r in jobs.approx_top_keywords(spark, sf001).collect()}
    assert {k for k, c in true.items() if c >= 0.005 * n} <= set(got)
    assert all(true[k] >= 0.004 * n and abs(got[k] - true[k]) <= 0.001 * n for k in got)


def test_sample_is_reproducible_and_near_the_fraction(spark, sf001):
    first = jobs.sample_films_by_genre(spark, sf001)
    ids = sorted(r.movie_id for r in first.collect())
    again = sorted(r.movie_id for r in jobs.sample_films_by_genre(spark, sf001).repartition(3).collect())
    assert ids == again and len(ids) == len(set(ids))
    totals = dict(duck(sf001).execute(star_sql("select genre, count(*) from film_profile group by genre")).fetchall())
    counts = {r.genre: r["count"] for r in first.groupBy("genre").count().collect()}
    for g, m in totals.items():
        assert abs(counts.get(g, 0) - 0.01 * m) <= 4 * math.sqrt(0.01 * 0.99 * m) + 1
