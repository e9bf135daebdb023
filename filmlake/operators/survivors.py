"""Deterministic survivors: keep the first row of each key under a total order.

Implemented as a keyed ``min`` over a struct whose leading fields are the sort
key, so Spark combines partial results on the map side before the shuffle. A
key holding a large share of all rows is reduced inside each input partition
and never gathers its raw rows into one task, unlike a ranking window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_key(c: Column | str, descending: bool = False, nulls_last: bool | None = None) -> list[Column]:
    """Struct fields that order rows like ``ORDER BY c [DESC] [NULLS FIRST|LAST]``.

    Descending order negates the value, so it applies to numbers (pass dates
    through ``unix_date``). Defaults follow SQL: ascending puts nulls first,
    descending puts them last.
    """
    c = F.col(c) if isinstance(c, str) else c
    if nulls_last is None:
        nulls_last = descending
    flag = c.isNull() if nulls_last else c.isNotNull()
    return [flag, -c if descending else c]


def row_hash(columns: Sequence[str]) -> Column:
    """Hash of a row's values; a null counts, so values that change places change it."""
    return F.xxhash64(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def values_hash(columns: Sequence[str]) -> Column:
    """Like :func:`row_hash`, and faster, for columns that hold no arrays or structs."""
    return F.xxhash64(*[part for c in columns for part in (F.isnull(c), F.col(c))])


def rows_digest(columns: Sequence[str]) -> Column:
    """Aggregate that tells whether a group's rows changed, whatever their order; repeats count."""
    return sum_of_hashes(row_hash(columns))


def sum_of_hashes(hashes: Column) -> Column:
    """Exact sum of 64-bit hashes; both halves are summed as integers, as adding decimals row by row is slow."""
    high, low = F.sum(F.shiftright(hashes, 32)), F.sum(hashes.bitwiseAND(F.lit(0xFFFFFFFF)))
    return (high.cast("decimal(27,0)") * F.lit(2**32).cast("decimal(10,0)") + low).cast("decimal(38,0)")


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per distinct ``keys`` (nulls group together): the first by ``order``.

    ``order`` is a flat list of ascending sort fields, typically built with
    :func:`sort_key`; ties on all of them are broken by the payload itself,
    so the result never depends on row order or partitioning.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    best = F.min(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[p].alias(p) for p in payload])
