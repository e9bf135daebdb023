"""Reconciliation reports: conflicting labels, name variants, films in both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.parsing import release_year
from filmlake.functions.text import norm_name
from filmlake.session import checkpoint_dir


def credit_gender_conflicts(candidates: DataFrame) -> DataFrame:
    """Credits whose source rows carry two or more distinct gender labels."""
    agg = candidates.groupBy("movie_id", "artist").agg(
        F.array_sort(F.collect_set("gender")).alias("labels"),
        F.count("*").alias("n_candidates"),
        F.min("gender").alias("chosen"),
    )
    return agg.where(F.size("labels") >= 2)


def artist_name_variants(credit_rows: DataFrame) -> DataFrame:
    """Names equal after normalisation, grouped with their credit counts."""
    per_name = credit_rows.groupBy("artist").agg(F.count("*").alias("n"))
    normed = per_name.withColumn("norm_name", norm_name("artist"))
    agg = normed.groupBy("norm_name").agg(
        F.array_sort(F.collect_list("artist")).alias("variants"), F.sum("n").alias("n_credits")
    )
    return agg.where(F.size("variants") >= 2).select("norm_name", "variants", "n_credits")


def cross_feed_duplicates(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Flat and nested films with the same normalised title and year but different ids."""
    flat_films = (
        flat.select(F.col("id").alias("flat_id"), F.col("tituloPincipal").alias("title"), F.col("anoLancamento").alias("year"))
        .dropna()
        .distinct()
    )
    nested_films = (
        nested.select(F.col("id").alias("nested_id"), "title", release_year("release_date").alias("year"))
        .dropna()
        .distinct()
    )
    titles = flat_films.select("title").unionByName(nested_films.select("title")).distinct()
    normed = titles.withColumn("norm_title", norm_name("title"))
    f = flat_films.join(normed, "title").drop("title")
    n = nested_films.join(normed, "title").drop("title")
    pairs = f.join(n, ["norm_title", "year"]).where(F.col("flat_id") != F.col("nested_id").cast("string"))
    return pairs.select("flat_id", "nested_id", "year", "norm_title").distinct()


def certain_pairs(pairs: DataFrame) -> DataFrame:
    """(id, partner, main) of every film in a pair; partner and main are null unless it may be merged.

    Two films are one only if neither is paired with any third. ``main`` is the
    nested feed's id, or the smaller id where both feeds use both ids.
    """
    flat, nested = F.col("flat_id"), F.col("nested_id").cast("string")
    both = F.array(
        F.struct(flat.alias("id"), nested.alias("other"), nested.alias("main")), F.struct(nested.alias("id"), flat.alias("other"), nested.alias("main"))
    )
    films = pairs.select(F.inline(both)).groupBy("id").agg(F.min("other").alias("other"), F.max("other").alias("last"), F.min("main").alias("main"))
    alone = films.where(F.col("other") == F.col("last"))
    merged = (
        alone.groupBy(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
        .agg(F.count("*").alias("n"), F.min("main").alias("main"))
        .where("n = 2")
        .select("main", F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("partner")), F.struct(F.col("b").alias("id"), F.col("a").alias("partner")))).alias("film"))
    )
    return films.select("id").join(merged.select("film.*", "main"), "id", "left")


def unified_films(profile: DataFrame, credit_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per film of either feed; a film that both hold under different ids appears once.

    ``profile`` is the film profile, ``credit_rows`` the credits and ``pairs``
    the probable duplicates. Films with several candidates stay apart and are
    marked as ambiguous.
    """
    checkpoint_dir(pairs.sparkSession)
    matches = certain_pairs(pairs).checkpoint()
    films = profile.join(matches, profile["movie_id"] == matches["id"], "left").where(F.col("main").isNull() | (F.col("main") == F.col("movie_id")))
    names = credit_rows.select("artist").distinct().withColumn("norm_name", norm_name("artist"))
    other_ids = matches.where("main != id").select(F.col("id").alias("movie_id"), "main")
    artists = (
        credit_rows.join(names, "artist")
        .join(other_ids, "movie_id", "left")
        .groupBy(F.coalesce("main", "movie_id").alias("movie_id"))
        .agg(F.count_distinct("norm_name").alias("n_artists"))
    )
    return films.join(artists, "movie_id", "left").select(
        "movie_id",
        F.col("partner").alias("merged_id"),
        "title",
        "genre",
        "year",
        "rating",
        "popularity",
        F.coalesce("n_artists", F.lit(0)).alias("n_artists"),
        (F.col("id").isNotNull() & F.col("main").isNull()).alias("ambiguous"),
    )


# Reference SQL (DuckDB) over the star definitions of ``star.sql``.

CREDIT_GENDER_CONFLICTS_SQL = """
select movie_id, artist, list_sort(list(distinct gender) filter (where gender is not null)) as labels,
  count(*) as n_candidates, min(gender) as chosen
from credit_cand where movie_id is not null and artist is not null
group by movie_id, artist having count(distinct gender) >= 2
"""

ARTIST_NAME_VARIANTS_SQL = """
select norm_name, list_sort(list(artist)) as variants, sum(n) as n_credits from (
  select artist, count(*) as n,
    regexp_replace(regexp_replace(lower(nfc_normalize(artist)), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') as norm_name
  from credits group by artist)
group by norm_name having count(*) >= 2
"""

CROSS_FEED_DUPLICATES_SQL = """
, ff as (select distinct id as flat_id, tituloPincipal as title, anoLancamento as year from flat
         where id is not null and tituloPincipal is not null and anoLancamento is not null),
nf as (select distinct id as nested_id, title, release_year as year from nested
       where id is not null and title is not null and release_year is not null)
select distinct ff.flat_id, nf.nested_id, ff.year,
  regexp_replace(regexp_replace(lower(nfc_normalize(ff.title)), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') as norm_title
from ff join nf on ff.year = nf.year
  and regexp_replace(regexp_replace(lower(nfc_normalize(ff.title)), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')
    = regexp_replace(regexp_replace(lower(nfc_normalize(nf.title)), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')
where ff.flat_id <> cast(nf.nested_id as varchar)
"""

KEYWORD_COOCCURRENCE_SQL = """
, kf as (select distinct movie_id, unnest(keywords) as k from dim_movie where movie_id is not null)
select row_number() over (order by n desc, a, b) as rank, a, b, n from (
  select x.k as a, y.k as b, count(*) as n from kf x join kf y on x.movie_id = y.movie_id and x.k < y.k
  where x.k is not null and y.k is not null group by x.k, y.k)
order by n desc, a, b limit 20
"""

UNIFIED_FILMS_SQL = """
, named as (
  select t, regexp_replace(regexp_replace(lower(nfc_normalize(t)), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') as norm
  from (select tituloPincipal as t from flat union select title from nested union select artist from credits)),
pairs as (
  select distinct f.id as f, cast(n.id as varchar) as n
  from flat f join named a on a.t = f.tituloPincipal join named b on b.norm = a.norm
  join nested n on n.title = b.t and n.release_year = f.anoLancamento where f.id <> cast(n.id as varchar)),
links as (select f as id, n as other from pairs union select n, f from pairs),
alone as (select id, min(other) as other from links group by id having count(*) = 1),
merged as (
  select x.id, x.other from alone x join alone y on y.id = x.other and y.other = x.id
  where exists (select 1 from pairs where n = x.id and f = x.other)
    and (x.id < x.other or not exists (select 1 from pairs where n = x.other and f = x.id))),
artists as (
  select coalesce(m.id, c.movie_id) as movie_id, count(distinct norm) as n_artists
  from credits c join named on t = c.artist left join merged m on m.other = c.movie_id group by 1)
select p.movie_id, m.other as merged_id, title, genre, year, rating, popularity, coalesce(n_artists, 0) as n_artists,
  m.id is null and p.movie_id in (select id from links) as ambiguous
from film_profile p left join merged m on m.id = p.movie_id left join artists a on a.movie_id = p.movie_id
where p.movie_id not in (select other from merged)
"""
