"""Incremental maintenance ends where a full rebuild does, across stops and reruns."""

import os

from filmlake import jobs
from filmlake.plans import trusted
from tests.compare import rows_of_spark


def _landing_order(df):
    return [r.file_path for r in df.select("file_path").distinct().orderBy("file_path").collect()]


def test_days_that_land_late_reach_the_merged_tables(spark, tmp_path):
    # Made-up films for the test: film 1 lands a day between two merged ones, film 2 stays as it was.
    import json

    def land(rows):
        root = str(tmp_path / f"inputs{len(rows)}")
        lines = [
            (f"/lake/Raw/Api/JSON/Drama/2024/01/{day:02d}/drama_001.json", json.dumps([{"id": film, "title": title}]), None)
            for day, film, title in rows
        ]
        spark.createDataFrame(lines, "file_path string, value string, modified_at timestamp").write.parquet(root + "/feed_lines.parquet")
        return root

    first = land([(1, 1, "Dawn"), (3, 1, "Dawn"), (1, 2, "Dusk")])
    later = land([(1, 1, "Dawn"), (3, 1, "Dawn"), (1, 2, "Dusk"), (2, 1, "Noon")])
    for job in (jobs.merge_daily_snapshot, jobs.film_rating_history):
        table = str(tmp_path / job.__name__)
        job(spark, first, table)
        merged = rows_of_spark(job(spark, later, table))
        assert merged == rows_of_spark(job(spark, later))
        assert merged == rows_of_spark(job(spark, later, table))
    assert len(merged) == 4
