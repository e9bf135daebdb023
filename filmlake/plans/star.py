"""Trusted feeds to the refined star: three dimensions and one rating fact.

Both feeds are stacked, not matched: ids are compared as text, so a bare-digit
flat id equal to a nested id is one film. Where several source rows give one
row of a table, the survivor is chosen by an explicit total order, so the star
is the same whatever the partitioning, row order or number of runs.

Measures repeat per credit in the fact. Instead of joining every source row to
every credit of its film and de-duplicating afterwards, sources are first
reduced to one row per (film, year) and only then fanned out to credits, so
the join output is exactly the fact's rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake import MISSING_LABEL
from filmlake.functions.parsing import decode_gender, path_date, release_year
from filmlake.operators.numbering import number_in_order
from filmlake.operators.survivors import first_by, sort_key
from filmlake.session import written

FACT_COLUMNS = ["movie_id", "rating", "popularity", "credit_id", "year_id"]
PROFILE_COLUMNS = [
    "movie_id",
    "title",
    "genre",
    "source",
    "keywords",
    "year",
    "decade",
    "rating",
    "popularity",
    "n_credits",
    "n_female",
    "n_male",
]

FLAT_FILM_COLUMNS = ["id", "tituloPincipal", "anoLancamento", "genero", "notaMedia", "numeroVotos", "file_path"]

FLAT_STAR_COLUMNS = [*FLAT_FILM_COLUMNS[:-1], "generoArtista", "nomeArtista", "file_path"]
"""What the star is built from; the export's other columns are in none of its tables."""

FLAT_ARTIST_COLUMNS = ["id", "nomeArtista", "generoArtista"]

_FLAT, _NESTED = "flat", "nested"


def film_candidates(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Every film row of both feeds with its ingestion date and feed priority."""
    empty = F.array().cast(T.ArrayType(T.StringType()))
    flat_rows = flat.select(
        F.col("id").alias("movie_id"),
        F.col("tituloPincipal").alias("title"),
        F.col("genero").alias("genre"),
        empty.alias("keywords"),
        F.lit(_FLAT).alias("source"),
        F.lit(1).alias("feed_rank"),
        path_date("file_path").alias("ingest_date"),
    )
    nested_rows = nested.select(
        F.col("id").cast("string").alias("movie_id"),
        "title",
        F.col("genre_main").alias("genre"),
        "keywords",
        F.lit(_NESTED).alias("source"),
        F.lit(0).alias("feed_rank"),
        path_date("file_path").alias("ingest_date"),
    )
    return nested_rows.unionByName(flat_rows)


def dim_movie(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """One row per film id; nested before flat, then the latest landing wins."""
    order = [
        F.col("feed_rank"),
        *sort_key(F.unix_date("ingest_date"), descending=True),
        *sort_key("genre"),
        *sort_key("title"),
        *sort_key("keywords"),
    ]
    best = first_by(film_candidates(flat, nested), ["movie_id"], order, ["title", "genre", "keywords", "source"])
    return best.select(
        "movie_id",
        "title",
        F.coalesce(F.get("keywords", 0), F.lit(MISSING_LABEL)).alias("keyword"),
        F.coalesce("genre", F.lit(MISSING_LABEL)).alias("genre"),
        "keywords",
        "source",
    )


def dim_year(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Distinct known release years; the key is the year itself, stable across runs."""
    years = flat.select(F.col("anoLancamento").alias("year")).unionByName(
        nested.select(release_year("release_date").alias("year"))
    )
    return years.where(F.col("year").isNotNull()).distinct().select(
        "year", F.col("year").cast("long").alias("year_id")
    )


def credit_candidates(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """(movie_id, artist, gender) of every flat row and nested cast member."""
    return _named(_flat_credits(flat).unionByName(_nested_credits(nested)))


def _flat_credits(flat: DataFrame) -> DataFrame:
    return flat.select(
        F.col("id").alias("movie_id"),
        F.col("nomeArtista").alias("artist"),
        F.col("generoArtista").alias("gender"),
    )


def _nested_credits(nested: DataFrame) -> DataFrame:
    members = nested.select(F.col("id").cast("string").alias("movie_id"), F.explode("cast").alias("m"))
    return members.select("movie_id", F.col("m.name").alias("artist"), decode_gender("m.gender").alias("gender"))


def _named(credit_rows: DataFrame) -> DataFrame:
    return credit_rows.where(F.col("movie_id").isNotNull() & F.col("artist").isNotNull())


def credits(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """One row per (movie_id, artist) with the smallest non-null gender label."""
    return credit_candidates(flat, nested).groupBy("movie_id", "artist").agg(_gender())


def _gender() -> Column:
    return F.min("gender").alias("gender")


def dim_credit(credit_rows: DataFrame) -> DataFrame:
    """Credits keyed 1..N in (movie_id, artist) order."""
    return number_in_order(credit_rows, ["movie_id", "artist"], "credit_id")


def flat_fact_sources(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("id").isNotNull()).select(
        F.col("id").alias("movie_id"),
        F.col("anoLancamento").cast("long").alias("year_id"),
        F.round(F.col("notaMedia"), 1).alias("rating"),
        F.lit(0.0).alias("popularity"),
        F.lit(1).alias("feed_rank"),
        path_date("file_path").alias("ingest_date"),
        F.lit(None).cast("string").alias("genre_main"),
        F.col("numeroVotos").cast("long").alias("votes"),
    )


def nested_fact_sources(nested: DataFrame) -> DataFrame:
    return nested.where(F.col("id").isNotNull()).select(
        F.col("id").cast("string").alias("movie_id"),
        release_year("release_date").cast("long").alias("year_id"),
        F.round(F.col("vote_average").cast("float"), 1).alias("rating"),
        F.col("popularity").cast("float").cast("double").alias("popularity"),
        F.lit(0).alias("feed_rank"),
        path_date("file_path").alias("ingest_date"),
        "genre_main",
        F.col("vote_count").alias("votes"),
    )


def fact_keys(sources: DataFrame) -> DataFrame:
    """One measure row per (movie_id, year_id): nested first, then latest landing."""
    return first_by(sources, ["movie_id", "year_id"], _measure_order(), ["rating", "popularity"])


def rated_films(sources: DataFrame) -> DataFrame:
    """(movie_id, year_id, rating, votes) of each film's latest year; tied source rows give their most votes."""
    order = [*_measure_order(), *sort_key("votes", descending=True)]
    keys = first_by(sources, ["movie_id", "year_id"], order, ["rating", "votes"])
    return first_by(keys, ["movie_id"], sort_key("year_id", descending=True), ["year_id", "rating", "votes"])


def _measure_order() -> list[Column]:
    return [
        F.col("feed_rank"),
        *sort_key(F.unix_date("ingest_date"), descending=True),
        *sort_key("genre_main"),
        *sort_key("rating"),
        *sort_key("popularity"),
    ]


def expand_to_credits(keys: DataFrame, keyed_credits: DataFrame) -> DataFrame:
    """Each (film, year) measure once per credit of the film; null credit if none.

    An inner join plus an anti join instead of one left join: Spark's adaptive
    execution can split a film with a huge cast across tasks in an inner join,
    but never on the right side of a left join. The measures are stored first,
    as both joins read them.
    """
    keys = written(keys, "measures")
    slim = keyed_credits.select("movie_id", "credit_id")
    credited = keys.join(slim, "movie_id", "inner")
    credited_films = slim.select("movie_id").distinct()
    uncredited = keys.join(credited_films, "movie_id", "left_anti").withColumn(
        "credit_id", F.lit(None).cast("long")
    )
    return credited.unionByName(uncredited).select(*FACT_COLUMNS)


def film_profile(keys: DataFrame, movies: DataFrame, credit_rows: DataFrame) -> DataFrame:
    """One analysis row per film of the fact: attributes, latest year, measures, cast counts."""
    latest = first_by(keys, ["movie_id"], sort_key("year_id", descending=True), ["year_id", "rating", "popularity"])
    counts = credit_rows.groupBy("movie_id").agg(
        F.count("*").alias("n_credits"),
        F.count_if(F.col("gender") == "actress").alias("n_female"),
        F.count_if(F.col("gender") == "actor").alias("n_male"),
    )
    year = F.col("year_id").cast("int")
    return (
        latest.join(movies.select("movie_id", "title", "genre", "source", "keywords"), "movie_id")
        .join(counts, "movie_id", "left")
        .select(
            "movie_id",
            "title",
            "genre",
            "source",
            "keywords",
            year.alias("year"),
            (year - year % 10).alias("decade"),
            "rating",
            "popularity",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_credits", "n_female", "n_male")],
        )
    )


@dataclass
class Star:
    """The star built from one snapshot of the conformed flat and trusted nested feeds.

    Attributes are lazy DataFrames; a query only pays for what it uses (the
    credit numbering, for instance, runs only when ``credit_id`` is needed).
    """

    flat: DataFrame
    nested: DataFrame

    @cached_property
    def flat_films(self) -> DataFrame:
        """What the flat feed says of films: its rows repeat that for every artist."""
        return self.flat.select(*FLAT_FILM_COLUMNS).distinct()

    @cached_property
    def flat_artists(self) -> DataFrame:
        """What the flat feed says of each film's artists."""
        return self.flat.select(*FLAT_ARTIST_COLUMNS).distinct()

    def with_stored_films(self) -> Star:
        """The same star; the flat feed's films, which three tables read, are told apart from its artists only once."""
        stored = Star(self.flat, self.nested)
        stored.flat_films = written(self.flat_films, "flat_films")
        return stored

    @cached_property
    def dim_movie(self) -> DataFrame:
        return dim_movie(self.flat_films, self.nested)

    @cached_property
    def dim_year(self) -> DataFrame:
        return dim_year(self.flat_films, self.nested)

    @cached_property
    def credits(self) -> DataFrame:
        return credits(self.flat, self.nested)

    @cached_property
    def dim_credit(self) -> DataFrame:
        """Like :func:`dim_credit` of the credits, which are merged while they are put in order."""
        rows = _named(_flat_credits(self.flat_artists).unionByName(_nested_credits(self.nested).distinct()))
        return number_in_order(rows, ["movie_id", "artist"], "credit_id", merged=[_gender()])

    @cached_property
    def fact_sources(self) -> DataFrame:
        return flat_fact_sources(self.flat_films).unionByName(nested_fact_sources(self.nested))

    @cached_property
    def fact_keys(self) -> DataFrame:
        return fact_keys(self.fact_sources)

    @cached_property
    def fact_flat(self) -> DataFrame:
        return expand_to_credits(fact_keys(flat_fact_sources(self.flat_films)), self.dim_credit)

    @cached_property
    def fact_nested(self) -> DataFrame:
        return expand_to_credits(fact_keys(nested_fact_sources(self.nested)), self.dim_credit)

    @cached_property
    def fact_rating(self) -> DataFrame:
        return expand_to_credits(self.fact_keys, self.dim_credit)

    @cached_property
    def film_profile(self) -> DataFrame:
        return film_profile(self.fact_keys, self.dim_movie, self.credits)


# Reference SQL (DuckDB) over the definitions of ``star.sql``.

FACT_FLAT_SQL = """
, fk as (
  select movie_id, year_id, rating, popularity from (
    select *, row_number() over (partition by movie_id, year_id order by ingest_date desc nulls last,
      rating asc nulls first) as rn
    from fact_src where feed_rank = 1)
  where rn = 1)
select k.movie_id, k.rating, k.popularity, c.credit_id, k.year_id from fk k left join dim_credit c on c.movie_id = k.movie_id
"""

FACT_NESTED_SQL = """
, fk as (
  select movie_id, year_id, rating, popularity from (
    select *, row_number() over (partition by movie_id, year_id order by ingest_date desc nulls last,
      genre_main asc nulls first, rating asc nulls first, popularity asc nulls first) as rn
    from fact_src where feed_rank = 0)
  where rn = 1)
select k.movie_id, k.rating, k.popularity, c.credit_id, k.year_id from fk k left join dim_credit c on c.movie_id = k.movie_id
"""
