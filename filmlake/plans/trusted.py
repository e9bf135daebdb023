"""Raw to trusted: the flat export as Parquet and JSON batches as typed rows.

Landed JSON lines are parsed where they sit; a line that is not one complete
JSON array or object is rejected (and kept for quarantine) instead of being
dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake.functions.parsing import FILM_RECORD, RECORD_FIELDS, parse_batch, path_date_part
from filmlake.session import together, written
from filmlake.sources import files
from filmlake.sources.tables import FLAT_COLUMNS

PARTITION_COLUMNS = ["genre_main", "ingest_year", "ingest_month", "ingest_day"]

TRUSTED_NESTED_SCHEMA = T.StructType(
    list(FILM_RECORD.fields)
    + [
        T.StructField("file_path", T.StringType()),
        T.StructField("ingest_year", T.StringType()),
        T.StructField("ingest_month", T.StringType()),
        T.StructField("ingest_day", T.StringType()),
    ]
)
TRUSTED_NESTED_COLUMNS = [f.name for f in TRUSTED_NESTED_SCHEMA.fields]


def trusted_flat(movie_rows: DataFrame) -> DataFrame:
    """The movies export's eleven source columns, values untouched, repeats kept."""
    return movie_rows.select(*FLAT_COLUMNS)


def parse_feed(feed_lines: DataFrame) -> DataFrame:
    """Landed lines with their parsed batch (null for a rejected line)."""
    return feed_lines.select("file_path", "value", "modified_at", parse_batch("value").alias("batch"))


def trusted_nested(feed_lines: DataFrame) -> DataFrame:
    """One typed row per record of every accepted line, tagged with its file and date.

    Narrow: a projection and a generator over each input partition, no shuffle.
    Rejected and empty batches are dropped by the missing position after the
    generator, as a filter before it would parse every line once more.
    """
    records = feed_lines.select(F.posexplode_outer(parse_batch("value")).alias("pos", "r"), "file_path").where(F.col("pos").isNotNull())
    return records.select(
        *[F.col("r")[name].alias(name) for name in RECORD_FIELDS],
        "file_path",
        *_ingest_date(),
    )


def _ingest_date() -> list[Column]:
    return [path_date_part("file_path", i).alias(name) for i, name in enumerate(PARTITION_COLUMNS[1:], 1)]


def parsed_lines(feed_lines: DataFrame) -> DataFrame:
    """A row for each record of the feed and for each rejected line, so that both are had from one parse.

    Lines differ much in length, so they are dealt evenly over the tasks first.
    """
    n = int(feed_lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rejected = F.col("batch").isNull()
    lines = parse_feed(feed_lines.repartition(n)).select(
        "batch", "file_path", rejected.alias("rejected"), *[F.when(rejected, F.col(c)).alias(c) for c in ("value", "modified_at")]
    )
    rows = lines.select(F.posexplode_outer("batch").alias("pos", "r"), "file_path", "rejected", "value", "modified_at")
    return rows.where(F.col("pos").isNotNull() | F.col("rejected")).select(
        *[F.col("r")[name].alias(name) for name in RECORD_FIELDS], "file_path", "rejected", "value", "modified_at"
    )


def write_feed(feed_lines: DataFrame, path: str) -> None:
    """Write the trusted nested table to ``path`` and the rejected lines beside it, to ``<path>_quarantine``."""
    parsed = written(parsed_lines(feed_lines), "parsed")
    records = parsed.where(~F.col("rejected")).select(*RECORD_FIELDS, "file_path", *_ingest_date())
    rejects = parsed.where("rejected").select("file_path", "value", "modified_at")
    together(
        lambda: files.write_partitioned(records, path, PARTITION_COLUMNS),
        lambda: files.write_parquet(rejects, path.rstrip("/") + "_quarantine"),
    )


def feed_line_rejects(feed_lines: DataFrame) -> DataFrame:
    """Every landed line that cannot be read as a batch, repeats kept."""
    return parse_feed(feed_lines).where(F.col("batch").isNull()).select("file_path", "value", "modified_at")


def partition_preview(nested: DataFrame, n: int = 10) -> DataFrame:
    """The first n distinct partition tuples of the trusted nested table."""
    keys = [F.col(c).asc_nulls_first() for c in PARTITION_COLUMNS]
    return nested.select(*PARTITION_COLUMNS).distinct().orderBy(*keys).limit(n)


# Reference SQL (DuckDB) over the definitions of ``star.sql``.

TRUSTED_NESTED_SQL = """
select id, title, release_date, popularity, vote_average, vote_count, genre_main, genres, keywords, "cast",
  file_path, ingest_year, ingest_month, ingest_day
from nested
"""

FEED_LINE_REJECTS_SQL = """
select file_path, value, modified_at from feed where batch is null
"""

PARTITION_PREVIEW_SQL = """
select distinct genre_main, ingest_year, ingest_month, ingest_day from nested
order by genre_main nulls first, ingest_year nulls first, ingest_month nulls first, ingest_day nulls first
limit 10
"""
