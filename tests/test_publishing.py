"""Landed JSON batches round-trip through the trusted parser; publishing is repeatable."""

import os

from pyspark.sql import functions as F

from filmlake import jobs
from filmlake.plans import ingestion, publish, trusted
from filmlake.sources import commits
from tests.compare import rows_of_spark


def test_landed_batches_round_trip(spark, sf001, tmp_path):
    raw = str(tmp_path / "raw")
    landed = jobs.extract_genre_feed(spark, sf001, raw_root=raw)
    lines = spark.read.option("recursiveFileLookup", "true").text(raw).select(
        "value", F.col("_metadata.file_path").alias("file_path")
    ).where(~F.col("file_path").contains("/_rejects/"))
    keys = landed.select("landing_key").distinct().count()
    assert lines.count() == keys, "one single-line file per landing key"
    parsed = trusted.trusted_nested(lines.withColumn("modified_at", F.current_timestamp()))
    assert trusted.feed_line_rejects(lines.withColumn("modified_at", F.current_timestamp())).count() == 0
    got = parsed.select(
        F.regexp_extract("file_path", r"((Drama|Romance)/\d{4}/\d{2}/\d{2}/[^/]+\.json)$", 1).alias("landing_key"),
        "id", "title", "popularity", "genre_main",
    )
    # Retried requests may land the same key; the latest request's batch is the file.
    latest = landed.join(
        landed.groupBy("landing_key").agg(F.max("request_id").alias("request_id")), ["landing_key", "request_id"]
    )
    want = latest.select("landing_key", "id", "title", "popularity", F.split("landing_key", "/")[0].alias("genre_main"))
    assert rows_of_spark(got) == rows_of_spark(want)
    non_ascii = lines.where(F.col("value").rlike(r"[^\x00-\x7F]")).count()
    escaped = lines.where(F.col("value").contains("\\u00")).count()
    assert non_ascii > 0 and escaped == 0
    rejects = spark.read.parquet(os.path.join(raw, "_rejects"))
    assert rejects.count() > 0


def test_publish_twice_gives_the_same_star(spark, sf001, tmp_path):
    target = str(tmp_path / "lake")
    first = {r.table_name: r.n_rows for r in jobs.publish_star(spark, sf001, target).collect()}
    v1 = commits.current_version(spark, target + "/star")
    tables1 = {t: rows_of_spark(commits.read_version_table(spark, v1, t)) for t in publish.STAR_TABLES}
    second = {r.table_name: r.n_rows for r in jobs.publish_star(spark, sf001, target).collect()}
    v2 = commits.current_version(spark, target + "/star")
    assert v1 != v2 and first == second
    for t in publish.STAR_TABLES:
        assert rows_of_spark(commits.read_version_table(spark, v2, t)) == tables1[t]


def test_registered_tables_count_like_their_jobs(spark, sf001, tmp_path):
    columns = jobs.catalog_register(spark, sf001, target=str(tmp_path / "catalog"), database="lake_test")
    parts = {r.column_name for r in columns.where("table_name = 'trusted_nested' and is_partition").collect()}
    assert parts == {"genre_main", "ingest_year", "ingest_month", "ingest_day"}
    assert spark.table("lake_test.trusted_nested").count() == jobs.trusted_nested(spark, sf001).count()
    assert spark.table("lake_test.trusted_flat").count() == spark.read.parquet(os.path.join(sf001, "movie_rows.parquet")).count()
    months = {r.ingest_month for r in spark.table("lake_test.trusted_nested").select("ingest_month").distinct().collect()}
    assert all(m is None or len(m) == 2 for m in months)


def test_statements_read_registered_tables_without_writing(spark, sf0001, odd_root, tmp_path, monkeypatch):
    jobs.catalog_register(spark, sf0001, target=str(tmp_path / "lake"), database="lake_sql")
    version = commits.current_version(spark, str(tmp_path / "lake/star"))
    with monkeypatch.context() as reading:
        reading.setattr(jobs, "scratch_path", None)  # anything that writes needs a place
        n_films = jobs.sql_over_lake(spark, sf0001, "select count(*) as n from {db}.dim_movie", "lake_sql").first().n
        assert jobs.sql_over_lake(spark, sf0001, database="lake_sql").count() > 0
    assert n_films == commits.read_version_table(spark, version, "dim_movie").count()
    jobs.catalog_register(spark, sf0001, target=str(tmp_path / "lake"), database="lake_sql")
    assert commits.current_version(spark, str(tmp_path / "lake/star")) == version
    other = jobs.sql_over_lake(spark, odd_root, "select count(*) as n from {db}.trusted_flat", "lake_sql").first().n
    assert other == spark.read.parquet(os.path.join(odd_root, "movie_rows.parquet")).count()


def test_unsupported_genres_select_nothing(spark):
    # Made-up requests: wrong case, trailing space and null are not served.
    requests = spark.createDataFrame(
        [(1, "Drama", "2024-01-01 10:00:00"), (2, "drama", "2024-01-01 10:00:00"), (3, "Romance ", "2024-01-02 00:30:00"),
         (4, None, "2024-01-03 00:00:00")],
        "request_id long, tipo string, at string",
    ).select("request_id", "tipo", F.to_timestamp("at").alias("requested_at"))
    served = {r.request_id: r.served for r in ingestion.resolve_ingest_requests(requests).collect()}
    assert served == {1: True, 2: False, 3: False, 4: False}
