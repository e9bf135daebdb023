"""Typing and screening of the flat movies export.

The export is text throughout, with '\\N' as its missing marker. Conforming
keeps only rows whose genre is exactly Drama or Romance and types the numeric
fields leniently; quarantining marks rows whose fields cannot be typed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.parsing import float_text_failure, int_text_failure, lenient_float, lenient_int

STAR_GENRES = ("Drama", "Romance")
"""Genres the star is built for; matched exactly (case and spaces matter)."""

INT_FIELDS = ["anoLancamento", "tempoMinutos", "numeroVotos", "anoNascimento", "anoFalecimento"]
FLOAT_FIELDS = ["notaMedia"]

CONFORMED_COLUMNS = [
    "id",
    "tituloPincipal",
    "anoLancamento",
    "tempoMinutos",
    "genero",
    "notaMedia",
    "numeroVotos",
    "generoArtista",
    "nomeArtista",
    "anoNascimento",
    "anoFalecimento",
    "file_path",
]


SERIES_COLUMNS = [
    *CONFORMED_COLUMNS[:3],
    "anoTermino",
    *CONFORMED_COLUMNS[3:-1],
    "personagem",
    "file_path",
]


def _typed(name: str) -> Column:
    if name in INT_FIELDS or name == "anoTermino":
        return lenient_int(name).alias(name)
    if name in FLOAT_FIELDS:
        return lenient_float(name).alias(name)
    return F.col(name)


def conform_flat_feed(movie_rows: DataFrame, genres: tuple[str, ...] = STAR_GENRES) -> DataFrame:
    """Drama and Romance rows of the export with numeric fields typed.

    The genre filter is a plain ``isin`` so it reaches the Parquet scan as a
    pushed filter. Repeated rows are kept.
    """
    return typed(movie_rows.where(F.col("genero").isin(*genres)), CONFORMED_COLUMNS)


def typed(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """These columns of export rows, numeric fields typed."""
    return rows.select(*[_typed(c) for c in columns])


def conform_series_feed(series_rows: DataFrame, genres: tuple[str, ...] = STAR_GENRES) -> DataFrame:
    """Drama and Romance rows of the series export, typed as films are, with end year and character."""
    return series_rows.where(F.col("genero").isin(*genres)).select(*[_typed(c) for c in SERIES_COLUMNS])


def quarantine_flat_rows(movie_rows: DataFrame) -> DataFrame:
    """Every export row with the names of its untypable fields and a verdict.

    A field that is null or exactly '\\N' is missing, not bad. The id is bad
    when null. ``reasons`` is sorted; ``quarantined`` is true when it is not
    empty.
    """
    checks = [F.when(F.col("id").isNull(), F.lit("id"))]
    checks += [F.when(int_text_failure(c), F.lit(c)) for c in INT_FIELDS]
    checks += [F.when(float_text_failure(c), F.lit(c)) for c in FLOAT_FIELDS]
    reasons = F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return movie_rows.select(*CONFORMED_COLUMNS, reasons.alias("reasons")).withColumn(
        "quarantined", F.size("reasons") > 0
    )


# Reference SQL (DuckDB) over the definitions of ``star.sql``.

CONFORM_FLAT_FEED_SQL = """
select id, tituloPincipal, anoLancamento, tempoMinutos, genero, notaMedia, numeroVotos, generoArtista,
  nomeArtista, anoNascimento, anoFalecimento, file_path
from flat
"""

SERIES_CONFORMED_SQL = r"""
, numbers as (
  select *, '^\s*([+-]?\d+)(\.\d*)?\s*$' as whole, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)\s*$' as real
  from series_rows where genero in ('Drama', 'Romance'))
select id, tituloPincipal, try_cast(nullif(regexp_extract(anoLancamento, whole, 1), '') as integer),
  try_cast(nullif(regexp_extract(anoTermino, whole, 1), '') as integer),
  try_cast(nullif(regexp_extract(tempoMinutos, whole, 1), '') as integer), genero,
  try_cast(nullif(regexp_extract(notaMedia, real, 1), '') as float),
  try_cast(nullif(regexp_extract(numeroVotos, whole, 1), '') as integer), generoArtista, nomeArtista,
  try_cast(nullif(regexp_extract(anoNascimento, whole, 1), '') as integer),
  try_cast(nullif(regexp_extract(anoFalecimento, whole, 1), '') as integer), personagem, file_path
from numbers
"""

QUARANTINE_BAD_FLAT_ROWS_SQL = """
, marked as (
  select m.*, list_sort(list_filter([
      case when id is null then 'id' end,
      case when anoLancamento is not null and anoLancamento <> '\\N'
        and try_cast(nullif(regexp_extract(anoLancamento, '^\\s*([+-]?\\d+)(\\.\\d*)?\\s*$', 1), '') as integer) is null
        then 'anoLancamento' end,
      case when tempoMinutos is not null and tempoMinutos <> '\\N'
        and try_cast(nullif(regexp_extract(tempoMinutos, '^\\s*([+-]?\\d+)(\\.\\d*)?\\s*$', 1), '') as integer) is null
        then 'tempoMinutos' end,
      case when numeroVotos is not null and numeroVotos <> '\\N'
        and try_cast(nullif(regexp_extract(numeroVotos, '^\\s*([+-]?\\d+)(\\.\\d*)?\\s*$', 1), '') as integer) is null
        then 'numeroVotos' end,
      case when anoNascimento is not null and anoNascimento <> '\\N'
        and try_cast(nullif(regexp_extract(anoNascimento, '^\\s*([+-]?\\d+)(\\.\\d*)?\\s*$', 1), '') as integer) is null
        then 'anoNascimento' end,
      case when anoFalecimento is not null and anoFalecimento <> '\\N'
        and try_cast(nullif(regexp_extract(anoFalecimento, '^\\s*([+-]?\\d+)(\\.\\d*)?\\s*$', 1), '') as integer) is null
        then 'anoFalecimento' end,
      case when notaMedia is not null and notaMedia <> '\\N'
        and try_cast(nullif(regexp_extract(notaMedia, '^\\s*([+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?)\\s*$', 1), '') as float) is null
        then 'notaMedia' end
    ], lambda x: x is not null)) as reasons
  from movie_rows m)
select id, tituloPincipal, anoLancamento, tempoMinutos, genero, notaMedia, numeroVotos, generoArtista, nomeArtista,
  anoNascimento, anoFalecimento, file_path, reasons, len(reasons) > 0 as quarantined
from marked
"""
