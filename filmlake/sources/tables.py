"""Access to the lake's input tables, stored as one Parquet dataset each.

Input column names are fixed by the upstream exports and are kept as they
are (including the export's spelling ``tituloPincipal``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the film lake.
MOVIE_ROWS = "movie_rows"
SERIES_ROWS = "series_rows"
FEED_LINES = "feed_lines"
CATALOGUE = "catalogue"
DETAILS = "details"
KEYWORD_ROWS = "keyword_rows"
CREDIT_ROWS = "credit_rows"
INGEST_REQUESTS = "ingest_requests"

# The eleven columns of the movies export, in export order.
FLAT_COLUMNS = [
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
]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from a folder holding ``<name>.parquet`` datasets."""
    return spark.read.parquet(table_path(root, name))
