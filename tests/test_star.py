import pytest

from filmlake import jobs
from filmlake.plans.reference import star_sql
from tests.compare import assert_same

STAR_TABLES = {
    "dim_movie": "select movie_id, title, keyword, genre, keywords, source from dim_movie",
    "dim_year": "select year, year_id from dim_year",
    "dim_credit": "select movie_id, artist, gender, credit_id from dim_credit",
    "fact_rating": "select movie_id, rating, popularity, credit_id, year_id from fact_rating",
    "film_profile": "select * from film_profile",
}


@pytest.mark.parametrize("name", sorted(STAR_TABLES))
@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_star_table_matches_reference(spark, request, name, which):
    root = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, root, star_sql(STAR_TABLES[name]))
