"""Landing of the flat exports as dated, delimited raw files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.plans.validation import multiset_difference
from filmlake.sources.files import read_csv, write_csv

CSV_ROOT = "Raw/Local/CSV"


def landing_dir(dataset: str, run_date: str) -> str:
    """Relative folder of a dataset's landing: Raw/Local/CSV/<Dataset>/yyyy/MM/dd."""
    y, m, d = run_date.split("-")
    return f"{CSV_ROOT}/{dataset}/{int(y):04d}/{int(m):02d}/{int(d):02d}"


def land_csv_dated(
    spark: SparkSession, exports: dict[str, DataFrame], raw_root: str, run_date: str, sep: str = "|"
) -> DataFrame:
    """Write each export (all columns but file_path) under its dated folder.

    Each landing is read back and compared with its input as a multiset
    (empty strings read back as null); a mismatch fails the job. Returns one
    row per dataset with its folder and the number of rows written.
    """
    rows = []
    for dataset, df in exports.items():
        body = df.drop("file_path")
        rel = landing_dir(dataset, run_date)
        path = os.path.join(raw_root, rel)
        write_csv(body, path, sep)
        back = read_csv(spark, path, sep, schema=body.schema)
        expected = body.select([F.when(F.col(c) != "", F.col(c)).alias(c) for c in body.columns])
        if any(multiset_difference(expected, back).first()):
            raise RuntimeError(f"landing of {dataset} under {rel} does not round-trip")
        rows.append(back.agg(F.count("*").alias("n_rows")).select(
            F.lit(dataset).alias("dataset"), F.lit(rel).alias("landing_dir"), "n_rows"
        ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
