"""Trusted, audit, ingestion and per-day jobs against DuckDB reference SQL."""

import pytest

from filmlake import jobs
from filmlake.plans import audit, conform, ingestion, trusted
from filmlake.plans.reference import star_sql
from tests.compare import assert_same

QUERIES = {
    "conform_flat_feed": conform.CONFORM_FLAT_FEED_SQL,
    "quarantine_bad_flat_rows": conform.QUARANTINE_BAD_FLAT_ROWS_SQL,
    "trusted_nested": trusted.TRUSTED_NESTED_SQL,
    "feed_line_rejects": trusted.FEED_LINE_REJECTS_SQL,
    "partition_preview": trusted.PARTITION_PREVIEW_SQL,
    "audit_raw_batches": audit.AUDIT_RAW_BATCHES_SQL,
    "late_landing_report": audit.LATE_LANDING_REPORT_SQL,
    "series_conformed": conform.SERIES_CONFORMED_SQL,
    "ingest_run_summary": audit.INGEST_RUN_SUMMARY_SQL,
    "resolve_ingest_requests": ingestion.RESOLVE_INGEST_REQUESTS_SQL,
    "top_popular_per_genre": ingestion.TOP_POPULAR_PER_GENRE_SQL,
    "enrich_movies": ingestion.ENRICH_MOVIES_SQL,
    "reject_failed_lookups": ingestion.REJECT_FAILED_LOOKUPS_SQL,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["sf001", "odd_root"])
def test_job_matches_reference(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, root), root, star_sql(QUERIES[name]))
