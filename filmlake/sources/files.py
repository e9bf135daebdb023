"""Writers for the lake's layers and the landing of raw files.

Tables are written with Spark's Parquet and CSV writers; a job that must
place files at exact object keys (the JSON batches of the metadata feed) does
so from executor tasks with Arrow's file system layer, one file per row, so
the work is spread over the cluster and a retried task rewrites the same keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``keys``, replacing only the partitions it touches.

    A rebalance before the write lets adaptive execution split hot partitions
    into several files and pack small ones together.
    """
    (
        df.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was completely written to ``path``."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


CSV_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


ROWS_PER_CSV_FILE = 1_000_000
"""Text with quoted line breaks is read one file a task, so files are kept to a size that one task can read."""


def write_csv(df: DataFrame, path: str, sep: str) -> None:
    """Delimited text with a header; fields holding the separator, a quote or a
    line break are quoted with quotes doubled; nulls are empty fields."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS).option("sep", sep)
    writer.option("maxRecordsPerFile", ROWS_PER_CSV_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, sep: str, schema: T.StructType | None = None) -> DataFrame:
    """Read delimited text with a header as untyped (string) columns."""
    reader = spark.read.options(**CSV_OPTIONS).option("sep", sep).option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_landed_json(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, value, modified_at): every line of the JSON files in all folders below ``path``."""
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").text(path)
    return lines.select("_metadata.file_path", "value", F.col("_metadata.file_modification_time").alias("modified_at"))


def read_landed_csv(spark: SparkSession, path: str, sep: str, columns: Sequence[str]) -> DataFrame:
    """An export's text columns and ``file_path``, from the CSV files in all folders below ``path``."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    reader = spark.read.options(**CSV_OPTIONS).option("sep", sep).option("multiLine", "true").schema(schema)
    return reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").csv(path).select(*columns, "_metadata.file_path")


def write_objects(df: DataFrame, root: str, key_col: str = "key", body_col: str = "body") -> DataFrame:
    """Write each row's ``body`` as one UTF-8 file at ``root/key``.

    Returns a DataFrame of (key, n_bytes) for the written files; nothing is
    written until it is acted on. Keys are hashed over tasks, so each file is
    written by exactly one task.
    """

    def write_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            sizes = []
            for key, body in zip(batch[key_col], batch[body_col]):
                path = f"{base.rstrip('/')}/{key}"
                filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
                data = body.encode("utf-8")
                with filesystem.open_output_stream(path) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({key_col: batch[key_col], "n_bytes": sizes})

    schema = T.StructType([T.StructField(key_col, T.StringType()), T.StructField("n_bytes", T.LongType())])
    return df.select(key_col, body_col).repartition(key_col).mapInPandas(write_batch, schema)
