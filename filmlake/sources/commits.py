"""A folder of immutable versions and a commit log naming the current one.

Writers put a whole new version (several tables) in a fresh folder and then
append one commit row; readers use the newest commit. A stopped writer
leaves an uncommitted folder that nothing reads, so every publish is
all-or-nothing and safe to repeat.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "version string, seq long"


def _log(root: str) -> str:
    return os.path.join(root.rstrip("/"), "_commits")


def versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of all committed versions, oldest first."""
    rows = spark.read.schema(_LOG_SCHEMA).json(_log(root)).orderBy("seq").collect()
    return [os.path.join(root.rstrip("/"), r["version"]) for r in rows]


def current_version(spark: SparkSession, root: str) -> str | None:
    try:
        log = spark.read.schema(_LOG_SCHEMA).json(_log(root))
    except Exception as exc:  # no commit yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    row = log.orderBy(F.desc("seq")).first()
    return None if row is None else os.path.join(root.rstrip("/"), row["version"])


def new_version(spark: SparkSession, root: str) -> str:
    """A fresh, uncommitted version folder under ``root``."""
    return os.path.join(root.rstrip("/"), f"v-{uuid.uuid4().hex}")


def commit(spark: SparkSession, root: str, version_path: str) -> None:
    log = _log(root)
    try:
        seq = spark.read.schema(_LOG_SCHEMA).json(log).agg(F.max("seq")).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            seq = None
        else:
            raise
    entry = spark.createDataFrame([(os.path.basename(version_path), 0 if seq is None else seq + 1)], _LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").json(log)


def read_version_table(spark: SparkSession, version_path: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(version_path, table))
