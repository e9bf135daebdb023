"""Dashboard tables computed from the film profile (one row per film).

Every measure is taken per film, not per fact row, so a film's rating is not
weighted by the size of its cast. Shares divide by totals computed over the
already-aggregated rows, which are small, so no step gathers raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake import MISSING_LABEL


def _share(count: str) -> Column:
    return F.col(count) / F.sum(count).over(Window.partitionBy())


def _as_double(c: str) -> Column:
    return F.col(c).cast("double")


def genre_distribution(profile: DataFrame) -> DataFrame:
    """Number of films and share of all films per genre."""
    counts = profile.groupBy("genre").agg(F.count("*").alias("n_films"))
    return counts.select("genre", "n_films", _share("n_films").alias("share"))


def keyword_films(profile: DataFrame) -> DataFrame:
    """(film, keyword) for each distinct real keyword of each film."""
    kw = F.explode(F.array_distinct("keywords")).alias("keyword")
    return profile.select("movie_id", "genre", "decade", kw).where(
        F.col("keyword").isNotNull() & (F.col("keyword") != MISSING_LABEL)
    )


def top_themes(profile: DataFrame, genre: str = "Drama", k: int = 10) -> DataFrame:
    """The k keywords held by most films of one genre."""
    counts = keyword_films(profile.where(F.col("genre") == genre)).groupBy("keyword").agg(
        F.count("*").alias("n_films")
    )
    ranked = counts.orderBy(F.desc("n_films"), "keyword").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_films"), "keyword"))
    return ranked.select(rank.alias("rank"), "keyword", "n_films")


def top_themes_by_decade(profile: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent keywords of each release decade."""
    counts = (
        keyword_films(profile.where(F.col("year").isNotNull()))
        .groupBy("decade", "keyword")
        .agg(F.count("*").alias("n_films"))
    )
    rank = F.row_number().over(Window.partitionBy("decade").orderBy(F.desc("n_films"), "keyword"))
    return counts.select("decade", rank.alias("rank"), "keyword", "n_films").where(F.col("rank") <= k)


def female_presence_by_decade(profile: DataFrame) -> DataFrame:
    """Actress credits and their share of all credits per genre and decade from 1950.

    The profile already carries each film's credit and actress counts, so
    no credit rows are read again.
    """
    films = profile.where(F.col("year") >= 1950)
    agg = films.groupBy("genre", "decade").agg(
        F.sum("n_female").alias("n_female"), F.sum("n_credits").alias("n_credits")
    )
    return agg.where(F.col("n_credits") > 0).select(
        "genre", "decade", "n_female", "n_credits", (F.col("n_female") / F.col("n_credits")).alias("share")
    )


def popularity_by_decade(profile: DataFrame) -> DataFrame:
    """Mean popularity of nested-feed films (the flat feed's 0.0 is a placeholder)."""
    films = profile.where(
        (F.col("source") == "nested") & F.col("year").isNotNull() & F.col("popularity").isNotNull()
    )
    return films.groupBy("genre", "decade").agg(
        F.count("*").alias("n_films"), F.avg("popularity").alias("avg_popularity")
    )


def rating_last_decade(profile: DataFrame, end_year: int | None = None) -> DataFrame:
    """Yearly mean rating per genre over the ten years ending at ``end_year``.

    Without ``end_year`` the latest year in the data is used, as a scalar
    subquery that Spark evaluates once.
    """
    end = F.lit(end_year) if end_year is not None else profile.select(F.max("year")).scalar()
    films = profile.where(F.col("year").between(end - 9, end) & F.col("rating").isNotNull())
    return films.groupBy("genre", "year").agg(
        F.count("*").alias("n_films"), F.avg(_as_double("rating")).alias("avg_rating")
    )


def cast_gender_ratio(credit_rows: DataFrame) -> DataFrame:
    """Credits, distinct artist names and share of credits per gender label.

    Every credit belongs to a film of the profile: credits and fact sources
    come from the same feed rows with a non-null id.
    """
    labelled = credit_rows.select("artist", F.coalesce("gender", F.lit(MISSING_LABEL)).alias("gender"))
    agg = labelled.groupBy("gender").agg(
        F.count("*").alias("n_credits"), F.count_distinct("artist").alias("n_artists")
    )
    return agg.select("gender", "n_credits", "n_artists", _share("n_credits").alias("share"))


def avg_rating_by_genre(profile: DataFrame) -> DataFrame:
    """Films, rated films and mean rating per genre, each film counted once."""
    return profile.groupBy("genre").agg(
        F.count("*").alias("n_films"),
        F.count("rating").alias("n_rated"),
        F.avg(_as_double("rating")).alias("avg_rating"),
    )


def volume_by_decade(profile: DataFrame) -> DataFrame:
    """Films released per genre and decade."""
    return profile.where(F.col("year").isNotNull()).groupBy("genre", "decade").agg(F.count("*").alias("n_films"))


def top_rated_movies(profile: DataFrame, k: int = 5) -> DataFrame:
    """The k best-rated films; popularity, then id, break ties."""
    order = [F.col("rating").desc_nulls_last(), F.col("popularity").desc_nulls_last(), F.col("movie_id").asc()]
    best = profile.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return best.select(rank.alias("rank"), "movie_id", "title", "genre", "year", "rating", "popularity")


def top_rated_genre_mix(top: DataFrame) -> DataFrame:
    """Genre split of the best-rated films."""
    return top.groupBy("genre").agg(F.count("*").alias("n_films"))


def leading_genre_by_decade(volume: DataFrame) -> DataFrame:
    """The genre(s) with most films in each decade; ties are all kept."""
    top = F.max("n_films").over(Window.partitionBy("decade"))
    return volume.withColumn("_top", top).where(F.col("n_films") == F.col("_top")).select(
        "decade", "genre", "n_films"
    )


def cast_majority_by_film(profile: DataFrame) -> DataFrame:
    """Films with a mostly female, mostly male or level cast."""
    majority = (
        F.when(F.col("n_female") > F.col("n_male"), "female")
        .when(F.col("n_male") > F.col("n_female"), "male")
        .otherwise("level")
    )
    agg = profile.where(F.col("n_credits") >= 1).groupBy(majority.alias("majority")).agg(F.count("*").alias("n_films"))
    return agg.select("majority", "n_films", _share("n_films").alias("share"))


def catalogue_size(movies: DataFrame) -> DataFrame:
    """Films in the film dimension, in total and per source feed."""
    films = movies.where(F.col("movie_id").isNotNull())
    return films.agg(
        F.count("*").alias("n_films"),
        F.count_if(F.col("source") == "nested").alias("n_nested"),
        F.count_if(F.col("source") == "flat").alias("n_flat"),
    )


def genre_rollup(profile: DataFrame) -> DataFrame:
    """Films and mean rating per (genre, decade), per genre and overall."""
    agg = profile.rollup("genre", "decade").agg(
        F.count("*").alias("n_films"),
        F.avg(_as_double("rating")).alias("avg_rating"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "genre_decade").when(F.col("_gid") == 1, "genre").otherwise("all")
    return agg.select(level.alias("level"), "genre", "decade", "n_films", "avg_rating")


def rating_moving_average(profile: DataFrame) -> DataFrame:
    """Per genre, each year's mean rating and the mean over the trailing five years."""
    yearly = (
        profile.where(F.col("year").isNotNull() & F.col("rating").isNotNull())
        .groupBy("genre", "year")
        .agg(F.count("*").alias("n_films"), F.avg(_as_double("rating")).alias("avg_rating"))
    )
    trailing = Window.partitionBy("genre").orderBy("year").rangeBetween(-4, 0)
    return yearly.select("genre", "year", "n_films", "avg_rating", F.avg("avg_rating").over(trailing).alias("moving_avg"))


def genre_decade_pivot(profile: DataFrame) -> DataFrame:
    """Films per decade with one column per main genre, plus other and total."""
    films = profile.where(F.col("year").isNotNull())
    return films.groupBy("decade").agg(
        F.count_if(F.col("genre") == "Drama").alias("drama"),
        F.count_if(F.col("genre") == "Romance").alias("romance"),
        F.count_if(~F.col("genre").isin("Drama", "Romance")).alias("other"),
        F.count("*").alias("total"),
    )


def rating_histogram(profile: DataFrame) -> DataFrame:
    """Films per genre and half-point rating bucket."""
    bucket = F.floor(_as_double("rating") * 2) / 2
    return (
        profile.where(F.col("rating").isNotNull())
        .groupBy("genre", bucket.cast("double").alias("bucket"))
        .agg(F.count("*").alias("n_films"))
    )


def popularity_rank_by_year(profile: DataFrame, k: int = 10) -> DataFrame:
    """The k most popular nested-feed films of each release year.

    Spark plans a per-partition group limit before the shuffle, so only k rows
    per year and partition move.
    """
    films = profile.where(
        (F.col("source") == "nested") & F.col("year").isNotNull() & F.col("popularity").isNotNull()
    )
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("popularity"), "movie_id"))
    return films.select("year", rank.alias("rank"), "movie_id", "title", "popularity").where(F.col("rank") <= k)


def artist_filmography(credit_rows: DataFrame, profile: DataFrame) -> DataFrame:
    """Per artist name: films, active years, genres and mean film rating.

    A credit is unique per (film, artist), so per-artist counts and means are
    already over distinct films.
    """
    films = profile.select("movie_id", "year", "genre", "rating")
    joined = credit_rows.select("movie_id", "artist").join(films, "movie_id")
    return joined.groupBy("artist").agg(
        F.count("*").alias("n_films"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.array_sort(F.collect_set("genre")).alias("genres"),
        F.avg(_as_double("rating")).alias("avg_rating"),
    )


def artist_career_span(credits: DataFrame, profile: DataFrame) -> DataFrame:
    """Per artist: first and last credited release year, and the years between without a release.

    An artist whose films all lack a year has nulls.
    """
    years = credits.join(profile.select("movie_id", "year"), "movie_id", "left").select("artist", "year").distinct()
    first, last = F.min("year"), F.max("year")
    gaps = (last - first + 1).cast("long") - F.count("year")
    return years.groupBy("artist").agg(first.alias("first_year"), last.alias("last_year"), gaps.alias("gap_years"))


def rating_vote_weighted(rated: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating per genre and decade, each film weighing as much as the votes behind its rating."""
    films = rated.where("year_id is not null and rating is not null and votes > 0").join(movies.select("movie_id", "genre"), "movie_id")
    year = F.col("year_id").cast("int")
    weighted = F.sum(F.col("rating").cast("double") * F.col("votes")) / F.sum("votes")
    return films.groupBy("genre", (year - year % 10).alias("decade")).agg(
        F.count("*").alias("n_films"), F.sum("votes").alias("total_votes"), weighted.alias("weighted_rating")
    )


def artist_age_at_release(flat: DataFrame) -> DataFrame:
    """Mean artist age at release per gender label and decade, from birth years."""
    cols = ["id", "nomeArtista", "generoArtista", "anoLancamento", "anoNascimento"]
    credits = flat.select(*cols).dropna().distinct()
    age = F.col("anoLancamento") - F.col("anoNascimento")
    year = F.col("anoLancamento")
    return (
        credits.where(age.between(0, 120))
        .groupBy(F.col("generoArtista").alias("gender"), (year - year % 10).alias("decade"))
        .agg(F.count("*").alias("n_credits"), F.avg(age.cast("double")).alias("avg_age"))
    )


def compare_films_series(films: DataFrame, series: DataFrame) -> DataFrame:
    """Titles, mean rating and cast make-up of films and series, per genre and decade.

    Both inputs are title profiles. Each title counts once, whatever its number
    of credits; titles without a year form rows with a null decade.
    """
    titles = films.withColumn("medium", F.lit("film")).unionByName(series.withColumn("medium", F.lit("series")))
    return titles.groupBy("medium", "genre", "decade").agg(
        F.count("*").alias("n_titles"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        *[F.sum(c).alias(c) for c in ("n_credits", "n_female", "n_male")],
    )


# Reference SQL (DuckDB) over the star definitions of ``star.sql``; tests
# compare each dashboard table with it.

GENRE_DISTRIBUTION_SQL = """
select genre, count(*) as n_films, count(*) / sum(count(*)) over () as share
from film_profile group by genre
"""

TOP_THEMES_SQL = """
select row_number() over (order by n_films desc, keyword) as rank, keyword, n_films from (
  select keyword, count(*) as n_films from (
    select distinct movie_id, unnest(keywords) as keyword from film_profile where genre = 'Drama')
  where keyword is not null and keyword <> 'sem registro' group by keyword)
order by n_films desc, keyword limit 10
"""

TOP_THEMES_BY_DECADE_SQL = """
select decade, rank, keyword, n_films from (
  select decade, keyword, n_films, row_number() over (partition by decade order by n_films desc, keyword) as rank
  from (select decade, keyword, count(*) as n_films from (
      select distinct movie_id, decade, unnest(keywords) as keyword from film_profile where year is not null)
    where keyword is not null and keyword <> 'sem registro' group by decade, keyword))
where rank <= 5
"""

FEMALE_PRESENCE_BY_DECADE_SQL = """
select p.genre, p.decade, count(*) filter (where c.gender = 'actress') as n_female, count(*) as n_credits,
  count(*) filter (where c.gender = 'actress') / count(*) as share
from credits c join film_profile p on p.movie_id = c.movie_id
where p.year >= 1950 group by p.genre, p.decade
"""

POPULARITY_BY_DECADE_SQL = """
select genre, decade, count(*) as n_films, avg(popularity) as avg_popularity from film_profile
where source = 'nested' and year is not null and popularity is not null group by genre, decade
"""

RATING_LAST_DECADE_SQL = """
select genre, year, count(*) as n_films, avg(rating::double) as avg_rating from film_profile
where year between (select max(year) from film_profile) - 9 and (select max(year) from film_profile)
  and rating is not null group by genre, year
"""

CAST_GENDER_RATIO_SQL = """
select gender, count(*) as n_credits, count(distinct artist) as n_artists, count(*) / sum(count(*)) over () as share
from (select coalesce(c.gender, 'sem registro') as gender, c.artist from credits c
      where c.movie_id in (select movie_id from film_profile))
group by gender
"""

AVG_RATING_BY_GENRE_SQL = """
select genre, count(*) as n_films, count(rating) as n_rated, avg(rating::double) as avg_rating
from film_profile group by genre
"""

VOLUME_BY_DECADE_SQL = """
select genre, decade, count(*) as n_films from film_profile where year is not null group by genre, decade
"""

TOP_RATED_MOVIES_SQL = """
select row_number() over (order by rating desc nulls last, popularity desc nulls last, movie_id) as rank,
  movie_id, title, genre, year, rating, popularity
from film_profile order by rating desc nulls last, popularity desc nulls last, movie_id limit 5
"""

TOP_RATED_GENRE_MIX_SQL = """
select genre, count(*) as n_films from (
  select genre from film_profile order by rating desc nulls last, popularity desc nulls last, movie_id limit 5)
group by genre
"""

LEADING_GENRE_BY_DECADE_SQL = """
select decade, genre, n_films from (
  select genre, decade, count(*) as n_films, max(count(*)) over (partition by decade) as top
  from film_profile where year is not null group by genre, decade)
where n_films = top
"""

CAST_MAJORITY_BY_FILM_SQL = """
select majority, count(*) as n_films, count(*) / sum(count(*)) over () as share from (
  select case when n_female > n_male then 'female' when n_male > n_female then 'male' else 'level' end as majority
  from film_profile where n_credits >= 1)
group by majority
"""

CATALOGUE_SIZE_SQL = """
select count(*) as n_films, count(*) filter (where source = 'nested') as n_nested,
  count(*) filter (where source = 'flat') as n_flat
from dim_movie where movie_id is not null
"""

GENRE_ROLLUP_SQL = """
select 'genre_decade' as level, genre, decade, count(*) as n_films, avg(rating::double) as avg_rating
from film_profile group by genre, decade
union all
select 'genre', genre, null, count(*), avg(rating::double) from film_profile group by genre
union all
select 'all', null, null, count(*), avg(rating::double) from film_profile
"""

RATING_MOVING_AVERAGE_SQL = """
select genre, year, n_films, avg_rating,
  avg(avg_rating) over (partition by genre order by year range between 4 preceding and current row) as moving_avg
from (select genre, year, count(*) as n_films, avg(rating::double) as avg_rating from film_profile
      where year is not null and rating is not null group by genre, year)
"""

GENRE_DECADE_PIVOT_SQL = """
select decade, count(*) filter (where genre = 'Drama') as drama, count(*) filter (where genre = 'Romance') as romance,
  count(*) filter (where genre not in ('Drama', 'Romance')) as other, count(*) as total
from film_profile where year is not null group by decade
"""

RATING_HISTOGRAM_SQL = """
select genre, floor(rating::double * 2) / 2 as bucket, count(*) as n_films from film_profile
where rating is not null group by genre, floor(rating::double * 2) / 2
"""

POPULARITY_RANK_BY_YEAR_SQL = """
select year, rank, movie_id, title, popularity from (
  select year, row_number() over (partition by year order by popularity desc, movie_id) as rank, movie_id, title, popularity
  from film_profile where source = 'nested' and year is not null and popularity is not null)
where rank <= 10
"""

ARTIST_FILMOGRAPHY_SQL = """
select c.artist, count(distinct c.movie_id) as n_films, min(p.year) as first_year, max(p.year) as last_year,
  list_sort(list(distinct p.genre)) as genres, avg(p.rating::double) as avg_rating
from credits c join film_profile p on p.movie_id = c.movie_id group by c.artist
"""

ARTIST_AGE_AT_RELEASE_SQL = """
select generoArtista as gender, anoLancamento - anoLancamento % 10 as decade, count(*) as n_credits,
  avg(anoLancamento - anoNascimento) as avg_age
from (select distinct id, nomeArtista, generoArtista, anoLancamento, anoNascimento from flat
      where id is not null and nomeArtista is not null and generoArtista is not null
        and anoLancamento is not null and anoNascimento is not null)
where anoLancamento - anoNascimento between 0 and 120
group by generoArtista, anoLancamento - anoLancamento % 10
"""

ARTIST_CAREER_SPAN_SQL = """
, years as (select distinct c.artist, p.year from dim_credit c left join film_profile p on p.movie_id = c.movie_id)
select artist, min(year), max(year), max(year) - min(year) + 1 - count(year) from years group by artist
"""

RATING_VOTE_WEIGHTED_SQL = """
, voted as (
  select cast(id as varchar) as movie_id, release_year as year, round(vote_average::float, 1)::float as rating,
    popularity::float::double as popularity, vote_count as votes, 0 as feed_rank, ingest_date, genre_main from nested
  union all
  select id, anoLancamento, round(notaMedia, 1)::float, 0.0, numeroVotos, 1, ingest_date, null from flat),
latest as (
  select * from (
    select *, row_number() over (partition by movie_id order by year desc nulls last, feed_rank,
      ingest_date desc nulls last, genre_main nulls first, rating nulls first, popularity nulls first,
      votes desc nulls last) as place
    from voted where movie_id is not null)
  where place = 1)
select m.genre, l.year - l.year % 10 as decade, count(*), sum(l.votes)::bigint, sum(l.rating::double * l.votes) / sum(l.votes)
from latest l join dim_movie m on m.movie_id = l.movie_id
where l.year is not null and l.rating is not null and l.votes > 0 group by 1, 2
"""

COMPARE_FILMS_SERIES_SQL = r"""
, series as (
  select id, genero, tituloPincipal as title, nomeArtista as artist, generoArtista as gender,
    try_cast(nullif(regexp_extract(anoLancamento, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '') as integer) as year,
    round(try_cast(nullif(regexp_extract(notaMedia, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$', 1), '') as float), 1)::float as rating,
    try_cast(array_to_string(regexp_extract_all(regexp_extract(file_path, '/(\d{4}/\d{2}/\d{2})/[^/]+$', 1), '\d+'), '-') as date) as landed
  from series_rows where genero in ('Drama', 'Romance') and id is not null),
named as (
  select id, genero as genre from series
  qualify row_number() over (partition by id order by landed desc nulls last, genero, title nulls first) = 1),
rated as (
  select id, year, rating from series
  qualify row_number() over (partition by id order by year desc nulls last, landed desc nulls last, rating nulls first) = 1),
members as (select id, artist, min(gender) as gender from series where artist is not null group by id, artist),
casts as (
  select id, count(*) as n, count(*) filter (where gender = 'actress') as f, count(*) filter (where gender = 'actor') as m
  from members group by id),
titles as (
  select 'series' as medium, genre, year - year % 10 as decade, rating, coalesce(n, 0) as n, coalesce(f, 0) as f, coalesce(m, 0) as m
  from named join rated using (id) left join casts using (id)
  union all select 'film', genre, decade, rating, n_credits, n_female, n_male from film_profile)
select medium, genre, decade, count(*), avg(rating::double), sum(n), sum(f), sum(m) from titles group by medium, genre, decade
"""
