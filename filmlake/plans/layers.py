"""The lake's layers one after the other: raw files, trusted tables, star.

Each step reads only files that the step before has written, so any of them
can run again on its own, and a row's ``file_path`` is the file it was read
from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from filmlake.plans import ingestion, landing, trusted
from filmlake.session import together
from filmlake.sources import files
from filmlake.sources.tables import FLAT_COLUMNS

JSON_ROOT = "Raw/Api/JSON"
TRUSTED_FLAT = "Trusted/flat"
TRUSTED_NESTED = "Trusted/nested"

SEPARATOR = "|"


def land_export(movie_rows: DataFrame, lake: str, run_date: str) -> str:
    """Write the movies export as delimited text under its dated folder; returns the folder."""
    path = os.path.join(lake, landing.landing_dir("Movies", run_date))
    files.write_csv(movie_rows.select(*FLAT_COLUMNS), path, SEPARATOR)
    return path


def land_batches(landed: DataFrame, lake: str) -> None:
    """Write planned film records as JSON batch files at their landing keys."""
    batches = files.write_objects(ingestion.batch_files(landed), os.path.join(lake, JSON_ROOT))
    batches.write.format("noop").mode("overwrite").save()


def build_trusted(spark: SparkSession, lake: str, export: str) -> tuple[DataFrame, DataFrame]:
    """Both trusted tables, written from the landed files and read back.

    The flat one holds the landing in the folder ``export``, as each export is
    a full one; the nested one holds every batch ever landed.
    """
    flat, nested = os.path.join(lake, TRUSTED_FLAT), os.path.join(lake, TRUSTED_NESTED)
    together(
        lambda: files.write_parquet(files.read_landed_csv(spark, export, SEPARATOR, FLAT_COLUMNS), flat),
        lambda: trusted.write_feed(files.read_landed_json(spark, os.path.join(lake, JSON_ROOT)), nested),
    )
    return files.read_parquet(spark, flat), files.read_parquet(spark, nested, trusted.TRUSTED_NESTED_SCHEMA)
