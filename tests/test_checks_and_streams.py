"""Facts, validation reports and whole-stream results against DuckDB reference SQL."""

import pytest

from filmlake import jobs
from filmlake.plans import star, trusted
from filmlake.plans.reference import star_sql
from tests.compare import assert_same

QUERIES = {
    "fact_flat": star.FACT_FLAT_SQL,
    "fact_nested": star.FACT_NESTED_SQL,
    "stream_trusted_nested": trusted.TRUSTED_NESTED_SQL,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_job_matches_reference(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, root), root, star_sql(QUERIES[name]))
