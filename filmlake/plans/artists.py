"""The artist dimension: one row per artist, however the name is spelled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake import MISSING_LABEL
from filmlake.functions.text import norm_name
from filmlake.operators.numbering import number_in_order
from filmlake.operators.survivors import first_by
from filmlake.session import checkpoint_dir


def _most_frequent(counted: DataFrame, value: str) -> DataFrame:
    """The value with the highest ``n`` for each norm_name; ties go to the smallest."""
    totals = counted.groupBy("norm_name", value).agg(F.sum("n").alias("n"))
    return first_by(totals, ["norm_name"], [-F.col("n"), F.col(value)], [value])


def dim_artist(keyed_credits: DataFrame, flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(artists, links): the artist dimension, and the artist_id of every credit_id.

    Names are one artist when they differ only in case, spacing or Unicode
    form; namesakes are not told apart. The commonest spelling names the
    artist. Life dates are the commonest of the conformed movies export, whose
    rows count as often as they occur.
    """
    checkpoint_dir(keyed_credits.sparkSession)
    names = keyed_credits.select("artist").distinct().withColumn("norm_name", norm_name("artist")).checkpoint()
    credits = keyed_credits.join(names, "artist")
    counts = credits.groupBy("norm_name").agg(
        F.count_distinct("movie_id").alias("n_films"),
        (F.count_if(F.col("gender") == "actress") - F.count_if(F.col("gender") == "actor")).alias("lead"),
    )
    gender = F.when(F.col("lead") > 0, "actress").when(F.col("lead") < 0, "actor").otherwise(MISSING_LABEL)
    artists = counts.join(_most_frequent(credits.groupBy("norm_name", "artist").agg(F.count("*").alias("n")), "artist"), "norm_name")
    for year, field in (("birth_year", "anoNascimento"), ("death_year", "anoFalecimento")):
        known = flat.where(F.col("id").isNotNull() & F.col(field).isNotNull())
        per_name = known.groupBy(F.col("nomeArtista").alias("artist"), F.col(field).alias(year)).agg(F.count("*").alias("n"))
        artists = artists.join(_most_frequent(per_name.join(names, "artist"), year), "norm_name", "left")
    numbered = number_in_order(artists.withColumn("gender", gender), ["norm_name"], "artist_id")
    dimension = numbered.select("artist_id", "norm_name", "artist", "gender", "birth_year", "death_year", "n_films")
    return dimension, credits.join(dimension.select("norm_name", "artist_id"), "norm_name").select("credit_id", "artist_id")


# Reference SQL (DuckDB) over the definitions of ``star.sql``.

DIM_ARTIST_SQL = r"""
, named as (
  select artist, regexp_replace(regexp_replace(lower(nfc_normalize(artist)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') as norm_name
  from (select distinct artist from credits)),
spelled as (
  select norm_name, artist, row_number() over (partition by norm_name order by count(*) desc, artist) as place
  from credits join named using (artist) group by norm_name, artist),
lives as (select norm_name, anoNascimento as b, anoFalecimento as d from flat join named on artist = nomeArtista where id is not null),
born as (select norm_name, b, row_number() over (partition by norm_name order by count(*) desc, b) as place from lives where b is not null group by norm_name, b),
died as (select norm_name, d, row_number() over (partition by norm_name order by count(*) desc, d) as place from lives where d is not null group by norm_name, d)
select row_number() over (order by norm_name) as artist_id, norm_name, any_value(s.artist) as artist,
  case sign(count(*) filter (where gender = 'actress') - count(*) filter (where gender = 'actor'))
    when 1 then 'actress' when -1 then 'actor' else 'sem registro' end as gender,
  any_value(b) as birth_year, any_value(d) as death_year, count(distinct movie_id) as n_films
from credits c join named n using (artist) join spelled s using (norm_name)
left join born using (norm_name) left join died using (norm_name)
where s.place = 1 and coalesce(born.place, 1) = 1 and coalesce(died.place, 1) = 1
group by norm_name
"""
