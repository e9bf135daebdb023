"""A star is published only if it passes its checks."""

from pyspark.sql import functions as F

from filmlake import jobs
from filmlake.plans import publish
from filmlake.sources import commits
from tests.compare import rows_of_spark


def test_a_damaged_star_leaves_the_published_one(spark, sf0001, tmp_path):
    target = str(tmp_path / "star")
    report = jobs.publish_checked_star(spark, sf0001, target).collect()
    assert len(report) == 9 and all(r.n_failures == 0 and r.passed and r.published for r in report)
    version = commits.current_version(spark, target)
    good = publish.read_star_tables(spark, target)
    before = {name: rows_of_spark(df) for name, df in good.items()}

    # Deliberate damage: a film missing from its dimension, and repeated credit numbers.
    film = good["fact_rating"].where("credit_id is not null").first().movie_id
    damaged = good | {
        "dim_movie": good["dim_movie"].where(F.col("movie_id").isNull() | (F.col("movie_id") != film)),
        "dim_credit": good["dim_credit"].withColumn("credit_id", F.greatest("credit_id", F.lit(3))),
    }
    report = {r.check: r for r in publish.publish_checked(damaged, target).collect()}
    failed = {name for name, r in report.items() if not r.passed}
    assert failed == {
        "dim_credit(credit_id)",
        "fact_rating.movie_id -> dim_movie.movie_id",
        "fact_rating.credit_id -> dim_credit.credit_id",
        "dim_credit.movie_id -> dim_movie.movie_id",
    }
    assert report["dim_credit(credit_id)"].n_failures == 1 and not any(r.published for r in report.values())
    assert commits.current_version(spark, target) == version

    assert all(r.published for r in jobs.publish_checked_star(spark, sf0001, target).collect())
    assert commits.current_version(spark, target) != version
    assert {name: rows_of_spark(df) for name, df in publish.read_star_tables(spark, target).items()} == before
