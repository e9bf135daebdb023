"""Models beat their trivial baselines on held-out films."""

import math

from pyspark.sql import functions as F

from filmlake import jobs
from filmlake.plans import learning


def test_rating_model_beats_the_mean(spark, sf001):
    pred = jobs.predict_rating(spark, sf001)
    profile = jobs.film_profile(spark, sf001).select("movie_id", "rating")
    rows = pred.join(profile, "movie_id").collect()
    assert all(0.0 <= r.predicted_rating <= 10.0 for r in rows)
    train = [r.rating for r in rows if not r.in_holdout and r.rating is not None]
    mean = sum(train) / len(train)
    held = [r for r in rows if r.in_holdout and r.rating is not None]
    rmse = math.sqrt(sum((r.predicted_rating - r.rating) ** 2 for r in held) / len(held))
    base = math.sqrt(sum((mean - r.rating) ** 2 for r in held) / len(held))
    assert rmse < base


def test_genre_classifier_beats_the_majority(spark, sf001):
    pred = jobs.classify_genre_from_keywords(spark, sf001)
    movies = jobs.dim_movie(spark, sf001).select("movie_id", "genre")
    rows = pred.join(movies, "movie_id").collect()
    assert all((r.predicted_genre == "Drama") == (r.p_drama >= 0.5) for r in rows)
    held = [r for r in rows if r.in_holdout]
    accuracy = sum(r.predicted_genre == r.genre for r in held) / len(held)
    drama = sum(r.genre == "Drama" for r in held) / len(held)
    assert accuracy > max(drama, 1 - drama)


def test_every_film_with_keywords_gets_a_mixture(spark, odd_root):
    films = jobs.dim_movie(spark, odd_root).where("movie_id is not null and exists(keywords, k -> k is not null)")
    rows = jobs.keyword_topics(spark, odd_root).collect()
    assert sorted(r.movie_id for r in rows) == sorted(r.movie_id for r in films.collect())
    for r in rows:
        assert abs(sum(r.topic_mixture) - 1) < 1e-6
        assert r.topic_mixture[r.main_topic - 1] == max(r.topic_mixture)


def test_clusters_cover_every_film(spark, odd_root):
    rows = jobs.film_clusters(spark, odd_root).collect()
    assert len(rows) == jobs.film_profile(spark, odd_root).count()
    assert len({r.cluster for r in rows}) > 1


def test_films_are_computed_once_for_fitting_and_scoring(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(title):
        computed.add(1)
        return title

    rows = [(f"m{i}", i % 2, 1990 + i % 9, i) for i in range(40)]
    films = spark.createDataFrame(rows, "title string, kind int, year int, n long").select(
        counted.asNondeterministic()("title").alias("movie_id"), "title", F.when(F.col("kind") == 0, "Drama").otherwise("Romance").alias("genre"),
        F.lit("nested").alias("source"), F.array(F.concat(F.lit("k"), F.col("kind"))).alias("keywords"), "year",
        (F.col("n") / 4).cast("float").alias("rating"), F.col("n").cast("double").alias("popularity"),
        F.col("n").alias("n_credits"), F.col("n").alias("n_female"),
    )
    for job in (learning.film_clusters, learning.predict_rating, learning.classify_genre_from_keywords, learning.keyword_topics):
        before = computed.value
        assert job(films).count() == len(rows)
        assert computed.value - before == len(rows), job.__name__
