"""Audits of the landed JSON feed: per file and per genre and ingestion day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.parsing import path_date, path_genre
from filmlake.functions.timeparts import utc_date
from filmlake.plans.trusted import parse_feed


def _line_facts(feed_lines: DataFrame) -> DataFrame:
    parsed = parse_feed(feed_lines)
    return parsed.select(
        "file_path",
        "modified_at",
        "batch",
        F.col("batch").isNull().alias("rejected"),
        F.coalesce(F.array_size("batch"), F.lit(0)).cast("long").alias("n_records"),
    )


def audit_raw_batches(feed_lines: DataFrame) -> DataFrame:
    """One row per landed file: counts, parse status, naming and lateness."""
    per_file = _line_facts(feed_lines).groupBy("file_path").agg(
        F.count("*").alias("n_lines"),
        F.sum("n_records").alias("n_records"),
        (~F.max("rejected")).alias("parsed"),
        F.max("modified_at").alias("modified_at"),
    )
    genre = path_genre("file_path")
    day = path_date("file_path")
    name = F.regexp_extract("file_path", r"([^/]+)$", 1)
    stem = F.regexp_extract(name, r"^(.*)_\d{3,}\.json$", 1)
    name_ok = F.coalesce(name.rlike(r"_\d{3,}\.json$") & (stem == F.lower(genre)), F.lit(False))
    return per_file.select(
        "file_path",
        genre.alias("genre"),
        day.alias("path_date"),
        "n_lines",
        "n_records",
        "parsed",
        name_ok.alias("name_ok"),
        (F.col("n_records") > 100).alias("oversize"),
        "modified_at",
        F.coalesce(utc_date("modified_at") > day, F.lit(False)).alias("late"),
    )


def late_landing_report(feed_lines: DataFrame) -> DataFrame:
    """Per genre and month of the folder date: files, files landed on a later day, and how many days late."""
    files = feed_lines.groupBy("file_path").agg(F.max("modified_at").alias("landed"))
    dated = files.select(path_genre("file_path").alias("genre"), path_date("file_path").alias("day"), utc_date("landed").alias("landed"))
    days = F.date_diff("landed", "day")
    counts = dated.where("day is not null").groupBy(
        "genre", F.date_format("day", "yyyy-MM").alias("month"), F.when(days >= 1, days).alias("delay_days")
    ).agg(F.count("*").alias("n_files"))
    late = F.when(F.col("delay_days").isNotNull(), F.struct("delay_days", "n_files"))
    n_late = F.coalesce(F.sum(F.when(F.col("delay_days").isNotNull(), F.col("n_files"))), F.lit(0))
    return counts.groupBy("genre", "month").agg(
        F.sum("n_files").alias("n_files"),
        n_late.alias("n_late"),
        (n_late / F.sum("n_files")).alias("late_share"),
        F.array_sort(F.collect_list(late)).alias("delays"),
    )


def request_landing_gaps(requests: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Per genre and run date: requests, files and records, and whether what was asked for has landed.

    ``requests`` are resolved requests; those that are never served are left
    out, as are files whose path names no genre or date. Status: ``missing``
    without a file, ``empty`` without a record, ``unrequested`` without a
    request, else ``landed``.
    """
    asked = requests.where("served").groupBy(F.col("tipo").alias("genre"), "run_date").agg(F.count("*").alias("n_requests"))
    files = _line_facts(feed_lines).groupBy("file_path").agg(F.sum("n_records").alias("n_records"))
    days = files.groupBy(path_genre("file_path").alias("genre"), path_date("file_path").alias("run_date")).agg(
        F.count("*").alias("n_files"), F.sum("n_records").alias("n_records")
    )
    both = asked.join(days.where("genre is not null and run_date is not null"), ["genre", "run_date"], "full").fillna(0)
    status = F.when(F.col("n_files") == 0, "missing").when(F.col("n_records") == 0, "empty").when(F.col("n_requests") == 0, "unrequested")
    return both.select("genre", "run_date", "n_requests", "n_files", "n_records", status.otherwise("landed").alias("status"))


def ingest_run_summary(feed_lines: DataFrame) -> DataFrame:
    """Per genre and ingestion day: files, lines, records, films, rejects, last landing."""
    lines = _line_facts(feed_lines).select(
        "*", path_genre("file_path").alias("genre"), path_date("file_path").alias("ingest_date")
    )
    per_day = lines.groupBy("genre", "ingest_date").agg(
        F.count_distinct("file_path").alias("n_files"),
        F.count("*").alias("n_lines"),
        F.sum("n_records").alias("n_records"),
        F.count_if("rejected").alias("n_rejected"),
        F.max("modified_at").alias("last_modified_at"),
    )
    films = (
        lines.where(~F.col("rejected"))
        .select("genre", "ingest_date", F.explode("batch").alias("r"))
        .groupBy(F.col("genre").alias("_genre"), F.col("ingest_date").alias("_date"))
        .agg(F.count_distinct("r.id").alias("n_films"))
    )
    same_day = F.col("genre").eqNullSafe(F.col("_genre")) & F.col("ingest_date").eqNullSafe(F.col("_date"))
    return per_day.join(films, same_day, "left").select(
        "genre",
        "ingest_date",
        "n_files",
        "n_lines",
        "n_records",
        F.coalesce("n_films", F.lit(0)).alias("n_films"),
        "n_rejected",
        "last_modified_at",
    )


# Reference SQL (DuckDB) over the definitions of ``star.sql``.

_PATH_DATE_SQL = (
    "try_cast(nullif(regexp_extract(file_path, '/(\\d{4})/(\\d{2})/(\\d{2})/[^/]+$', 1), '') || '-' || "
    "regexp_extract(file_path, '/(\\d{4})/(\\d{2})/(\\d{2})/[^/]+$', 2) || '-' || "
    "regexp_extract(file_path, '/(\\d{4})/(\\d{2})/(\\d{2})/[^/]+$', 3) as date)"
)
_GENRE_SQL = "nullif(regexp_extract(file_path, 'JSON/([^/]+)', 1), '')"

AUDIT_RAW_BATCHES_SQL = f"""
, per_file as (
  select file_path, count(*) as n_lines, sum(coalesce(len(batch), 0)) as n_records,
    bool_and(batch is not null) as parsed, max(modified_at) as modified_at
  from feed group by file_path)
select file_path, {_GENRE_SQL} as genre, {_PATH_DATE_SQL} as path_date, n_lines, n_records, parsed,
  coalesce(regexp_full_match(regexp_extract(file_path, '([^/]+)$', 1),
    lower({_GENRE_SQL}) || '_\\d{{3,}}\\.json'), false) as name_ok,
  n_records > 100 as oversize, modified_at,
  coalesce(cast(modified_at as date) > {_PATH_DATE_SQL}, false) as late
from per_file
"""

INGEST_RUN_SUMMARY_SQL = f"""
, lines as (select *, {_GENRE_SQL} as genre, {_PATH_DATE_SQL} as ingest_date from feed),
films as (
  select genre, ingest_date, count(distinct r.id) as n_films
  from (select genre, ingest_date, unnest(batch) as r from lines where batch is not null)
  group by genre, ingest_date)
select l.genre, l.ingest_date, count(distinct l.file_path) as n_files, count(*) as n_lines,
  sum(coalesce(len(l.batch), 0)) as n_records, coalesce(max(f.n_films), 0) as n_films,
  count(*) filter (where l.batch is null) as n_rejected, max(l.modified_at) as last_modified_at
from lines l left join films f on f.genre is not distinct from l.genre and f.ingest_date is not distinct from l.ingest_date
group by l.genre, l.ingest_date
"""

LATE_LANDING_REPORT_SQL = r"""
, files as (
  select file_path, nullif(regexp_extract(file_path, 'JSON/([^/]+)', 1), '') as genre,
    try_cast(replace(regexp_extract(file_path, '/(\d{4}/\d{2}/\d{2})/[^/]+$', 1), '/', '-') as date) as day,
    cast(max(modified_at) as date) as landed
  from feed_lines group by file_path),
delays as (
  select genre, strftime(day, '%Y-%m') as month, case when landed > day then landed - day end as delay, count(*) as n
  from files where day is not null group by 1, 2, 3)
select genre, month, sum(n)::bigint, coalesce(sum(n) filter (where delay is not null), 0)::bigint,
  coalesce(sum(n) filter (where delay is not null), 0) / sum(n),
  coalesce(list({'delay_days': delay, 'n_files': n} order by delay) filter (where delay is not null), [])
from delays group by genre, month
"""

REQUEST_LANDING_GAPS_SQL = r"""
, asked as (
  select tipo as genre, cast(requested_at as date) as run_date, count(*) as n_requests from ingest_requests
  where tipo in ('Drama', 'Romance') group by 1, 2),
landed as (
  select regexp_extract(file_path, 'JSON/([^/]+)', 1) as genre,
    try_cast(array_to_string(regexp_extract_all(regexp_extract(file_path, '/(\d{4}/\d{2}/\d{2})/[^/]+$', 1), '\d+'), '-') as date) as run_date,
    count(distinct file_path) as n_files, sum(coalesce(len(batch), 0)) as n_records
  from feed group by 1, 2 having genre <> '' and run_date is not null)
select genre, run_date, coalesce(n_requests, 0), coalesce(n_files, 0), coalesce(n_records, 0),
  case when n_files is null then 'missing' when n_records = 0 then 'empty' when n_requests is null then 'unrequested' else 'landed' end
from asked full join landed using (genre, run_date)
"""
