"""Session helpers: shared scratch storage for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, configuring Spark if needed.

    On a cluster the folder must be named by ``spark.checkpoint.dir`` (a
    shared file system that survives executor loss). Only a local session
    with no setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running filmlake jobs")
        configured = tempfile.mkdtemp(prefix="filmlake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back.

    For iterations: unlike a checkpoint, the result carries no constraints over
    from the plan before it, which would pile up round by round and slow the
    planner down, and its size is known, so small tables are broadcast.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def together(*steps: Callable[[], Any]) -> list[Any]:
    """Run steps that do not need each other at the same time; returns their results in order.

    While the last tasks of one step still run, the others use the free cores.
    """
    inheriting = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheriting(step)) for step in steps]
    return [step.result() for step in running]
