import pytest

from filmlake import jobs
from filmlake.plans import matching
from filmlake.plans.reference import star_sql
from tests.compare import assert_same

QUERIES = ["credit_gender_conflicts", "artist_name_variants", "cross_feed_duplicates", "keyword_cooccurrence"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_report_matches_reference(spark, request, name, which):
    root = request.getfixturevalue(which)
    sql = getattr(matching, f"{name.upper()}_SQL")
    assert_same(getattr(jobs, name)(spark, root), root, star_sql(sql))
