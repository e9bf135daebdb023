import pytest

from filmlake import jobs
from filmlake.plans import analytics
from filmlake.plans.reference import star_sql
from tests.compare import assert_same

QUERIES = [
    "genre_distribution",
    "top_themes",
    "top_themes_by_decade",
    "female_presence_by_decade",
    "popularity_by_decade",
    "rating_last_decade",
    "cast_gender_ratio",
    "avg_rating_by_genre",
    "volume_by_decade",
    "top_rated_movies",
    "top_rated_genre_mix",
    "leading_genre_by_decade",
    "cast_majority_by_film",
    "catalogue_size",
    "genre_rollup",
    "rating_moving_average",
    "genre_decade_pivot",
    "rating_histogram",
    "popularity_rank_by_year",
    "artist_filmography",
    "artist_age_at_release",
    "artist_career_span",
    "rating_vote_weighted",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_dashboard_table_matches_reference(spark, request, name, which):
    root = request.getfixturevalue(which)
    sql = getattr(analytics, f"{name.upper()}_SQL")
    assert_same(getattr(jobs, name)(spark, root), root, star_sql(sql))
