"""Selection, enrichment and landing of the metadata service's films.

The service's film list and lookup responses are tables here (catalogue,
details, keyword_rows, credit_rows). Each ingestion request asks for one
genre; its most popular films are enriched with details, ordered keywords and
billed cast, cut into batches and landed as dated JSON files. Films whose
detail lookup failed are reported in a rejects table instead of vanishing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake.functions.timeparts import utc_date

# Genres the ingestion serves, with the metadata service's genre codes.
GENRE_CODES = {"Drama": 18, "Romance": 10749}

PAGES = 10
PAGE_SIZE = 20
BATCH_SIZE = 100


def genre_codes(spark: SparkSession, codes: dict[str, int] = GENRE_CODES) -> DataFrame:
    """The served genres as a two-column table (a parameter, so its size is fixed)."""
    return spark.createDataFrame(list(codes.items()), "genre string, genre_code int")


def top_popular_per_genre(catalogue: DataFrame, genres: DataFrame, n: int = PAGES * PAGE_SIZE) -> DataFrame:
    """For each genre, its n most popular catalogue films, ranked 1..n.

    Popularity descending with nulls last, then id. Spark keeps only the top n
    per genre inside each partition before shuffling.
    """
    films = catalogue.select(
        "id", "popularity", F.explode(F.array_distinct(F.col("genres.id"))).alias("genre_code")
    )
    tagged = films.join(F.broadcast(genres), "genre_code")
    rank = F.row_number().over(
        Window.partitionBy("genre").orderBy(F.col("popularity").desc_nulls_last(), F.col("id"))
    )
    return tagged.select("genre", rank.alias("rank"), "id", "popularity").where(F.col("rank") <= n)


def genre_names(genres_col: str = "genres"):
    return F.transform(F.col(genres_col), lambda g: g["name"])


def enrich_movies(details: DataFrame, keyword_rows: DataFrame, credit_rows: DataFrame) -> DataFrame:
    """One nested film record per details row with ordered keywords and cast."""
    keywords = keyword_rows.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("kw")
    ).select("id", F.transform("kw", lambda k: k["name"]).alias("keywords"))
    cast = credit_rows.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "name", "character", "gender"))).alias("cr")
    ).select(
        "id",
        F.transform(
            "cr", lambda c: F.struct(c["name"].alias("name"), c["character"].alias("character"), c["gender"].alias("gender"))
        ).alias("cast"),
    )
    empty_kw = F.array().cast(T.ArrayType(T.StringType()))
    empty_cast = F.array().cast(
        T.ArrayType(
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("character", T.StringType()),
                    T.StructField("gender", T.LongType()),
                ]
            )
        )
    )
    return (
        details.join(keywords, "id", "left")
        .join(cast, "id", "left")
        .select(
            "id",
            "title",
            "release_date",
            "popularity",
            "vote_average",
            "vote_count",
            genre_names().alias("genres"),
            F.coalesce("keywords", empty_kw).alias("keywords"),
            F.coalesce("cast", empty_cast).alias("cast"),
        )
    )


def reject_failed_lookups(catalogue: DataFrame, details: DataFrame) -> DataFrame:
    """Catalogue films without a details row."""
    return catalogue.join(details.select("id"), "id", "left_anti").select(
        "id", "popularity", genre_names().alias("genres")
    )


def resolve_ingest_requests(requests: DataFrame, codes: dict[str, int] = GENRE_CODES) -> DataFrame:
    """Served or not, genre code, UTC run date and landing prefix of each request."""
    code = F.lit(None).cast("int")
    for name, value in codes.items():
        code = F.when(F.col("tipo") == name, F.lit(value)).otherwise(code)
    run_date = utc_date("requested_at")
    return requests.select(
        "request_id",
        "tipo",
        "requested_at",
        code.alias("genre_code"),
        code.isNotNull().alias("served"),
        run_date.alias("run_date"),
        F.when(code.isNotNull(), F.concat_ws("/", "tipo", F.date_format(run_date, "yyyy/MM/dd"))).alias(
            "landing_prefix"
        ),
    )


def one_request_a_day(requests: DataFrame) -> DataFrame:
    """The last request of each genre text and UTC date; the others would land the same files again."""
    last = F.max(F.struct("requested_at", "request_id"))
    days = requests.groupBy("tipo", utc_date("requested_at").alias("run_date")).agg(last.alias("last"))
    return days.select("last.request_id", "tipo", "last.requested_at")


def landing_key(genre: str, run_date: str, batch_no: str):
    """'Genre/yyyy/MM/dd/genre_NNN.json' for a batch."""
    return F.format_string(
        "%s/%s/%s_%03d.json", F.col(genre), F.date_format(run_date, "yyyy/MM/dd"), F.lower(genre), F.col(batch_no)
    )


def plan_genre_feed(
    requests: DataFrame,
    catalogue: DataFrame,
    details: DataFrame,
    keyword_rows: DataFrame,
    credit_rows: DataFrame,
    genres: DataFrame,
    n: int = PAGES * PAGE_SIZE,
    batch_size: int = BATCH_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """(landed records, rejected films) for every served request.

    Landed records carry request_id, batch_no, position, landing_key, the
    details fields and the nested record to serialize. The ranking is done
    once per genre, not once per request, and only ranked films are enriched.
    """
    served = resolve_ingest_requests(requests).where("served").select(
        "request_id", "requested_at", F.col("tipo").alias("genre"), "run_date"
    )
    top = top_popular_per_genre(catalogue, genres, n)
    selected = served.join(top, "genre")
    has_details = details.select("id")
    rejected = selected.join(has_details, "id", "left_anti").select("request_id", "genre", "rank", "id")
    # Safe to broadcast: at most n films for each served genre.
    chosen = F.broadcast(top.select("id").distinct())
    records = enrich_movies(*(rows.join(chosen, "id", "left_semi") for rows in (details, keyword_rows, credit_rows)))
    landed = selected.join(records.withColumnRenamed("popularity", "details_popularity"), "id")
    order = F.row_number().over(Window.partitionBy("request_id").orderBy("rank")) - 1
    landed = (
        landed.withColumn("_i", order)
        .withColumn("batch_no", (F.floor(F.col("_i") / batch_size) + 1).cast("int"))
        .withColumn("position", (F.col("_i") % batch_size + 1).cast("int"))
        .withColumn("landing_key", landing_key("genre", "run_date", "batch_no"))
    )
    record = F.struct(
        "id",
        "title",
        "release_date",
        F.col("details_popularity").alias("popularity"),
        "vote_average",
        "vote_count",
        F.col("genre").alias("genre_main"),
        "genres",
        "keywords",
        "cast",
    )
    return (
        landed.select(
            "request_id",
            "requested_at",
            "batch_no",
            "position",
            "landing_key",
            "id",
            "title",
            F.col("details_popularity").alias("popularity"),
            record.alias("record"),
        ),
        rejected,
    )


def batch_files(landed: DataFrame) -> DataFrame:
    """One (key, body) per landing key: a single-line JSON array in position order.

    When retried requests land the same key, the latest request's batch is
    the one kept, as a later upload replaces an earlier one.
    """
    batches = landed.groupBy("landing_key", "request_id", "requested_at").agg(
        F.array_sort(F.collect_list(F.struct("position", "record"))).alias("items")
    )
    latest = F.row_number().over(
        Window.partitionBy("landing_key").orderBy(F.desc("requested_at"), F.desc("request_id"))
    )
    body = F.to_json(F.transform("items", lambda x: x["record"]), {"ignoreNullFields": "false"})
    return batches.withColumn("_latest", latest).where("_latest = 1").select(
        F.col("landing_key").alias("key"), body.alias("body")
    )


# Reference SQL (DuckDB) over the lookup tables.

RESOLVE_INGEST_REQUESTS_SQL = """
select request_id, tipo, requested_at,
  case when tipo = 'Drama' then 18 when tipo = 'Romance' then 10749 end as genre_code,
  genre_code is not null as served, cast(requested_at as date) as run_date,
  case when genre_code is not null then tipo || '/' || strftime(cast(requested_at as date), '%Y/%m/%d') end as landing_prefix
from ingest_requests
"""

TOP_POPULAR_PER_GENRE_SQL = """
select genre, rank, id, popularity from (
  select g.genre, c.id, c.popularity,
    row_number() over (partition by g.genre order by c.popularity desc nulls last, c.id) as rank
  from catalogue c join (values ('Drama', 18), ('Romance', 10749)) g(genre, code)
    on list_contains(list_transform(c.genres, lambda x: x.id), g.code))
where rank <= 200
"""

ENRICH_MOVIES_SQL = """
select d.id, d.title, d.release_date, d.popularity, d.vote_average, d.vote_count,
  list_transform(d.genres, lambda g: g.name) as genres, coalesce(k.kw, []) as keywords, coalesce(c.members, []) as "cast"
from details d
left join (select id, list(name order by pos) as kw from keyword_rows group by id) k on k.id = d.id
left join (select id, list({'name': name, 'character': character, 'gender': gender} order by pos) as members
           from credit_rows group by id) c on c.id = d.id
"""

REJECT_FAILED_LOOKUPS_SQL = """
select c.id, c.popularity, list_transform(c.genres, lambda g: g.name) as genres
from catalogue c anti join details d on d.id = c.id
"""
