"""Gap-free numbering of a table in a global order, without a single-task sort.

A ``row_number`` window with no partition moves every row into one task. Here
rows are range-partitioned on the order columns (Spark samples the keys, so
a hot key is split across ranges), sorted inside each range and stored with
their range and position under the shared checkpoint folder, so both are fixed
even if an executor is lost. Each range's row count gives its offset, a table
with one row per range that is safe to broadcast; the number is offset plus the
row's position inside its range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.session import written


def number_in_order(
    df: DataFrame, order: Sequence[str], name: str, partitions: int | None = None, merged: Sequence[Column] = ()
) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` (ascending, nulls first).

    The order columns must identify rows uniquely, otherwise ties take an
    arbitrary but stable order. With the aggregates ``merged``, rows that agree
    on them become one; they lie in one range, so that needs no shuffle of its own.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order)
    rows = ranged.groupBy(*order).agg(*merged) if merged else ranged
    tagged = written(
        rows.sortWithinPartitions(*order).select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")), "ranges"
    )
    counts = tagged.groupBy("_pid").count()
    offsets = counts.select(
        "_pid",
        (F.sum("count").over(Window.orderBy("_pid")) - F.col("count")).alias("_offset"),
    )
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *rows.columns, (F.col("_offset") + position + 1).alias(name)
    )
