"""Physical plans keep work in the JVM, push filters to the scan and avoid one-task steps."""

import re

import pytest

from filmlake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["dim_movie", "dim_year", "fact_rating", "film_profile", "avg_rating_by_genre", "top_themes", "cast_gender_ratio"]
)
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_flat_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(jobs.conform_flat_feed(spark, sf0001))
    assert "PushedFilters: [In(genero, [Drama,Romance])]" in plan
    assert "tituloPincipal" in plan


def test_credit_numbering_has_no_single_partition_exchange(spark, sf0001):
    credits = jobs.dim_credit(spark, sf0001)
    plan = _plan(credits)
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
    ids = sorted(r.credit_id for r in credits.select("credit_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_each_landed_line_is_parsed_once(spark, sf0001):
    assert _plan(jobs.load_star(spark, sf0001).nested).count("from_json(ArrayType(StructType") == 1


def test_both_joins_of_the_fact_read_stored_measures(spark, sf0001):
    assert "from_json" not in _plan(jobs.fact_rating(spark, sf0001))
