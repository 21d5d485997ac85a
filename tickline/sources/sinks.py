"""Writers: partitioned tables that reruns replace instead of duplicating,
keyed merges, and JSON Lines exports.

* ``write_partitions`` replaces exactly the partitions it has rows of.
* ``merge_into`` is an upsert.  The rows of the touched partitions are read,
  combined with the updates by a per-key aggregate and written as new
  partitions.  The merge aggregates are commutative and idempotent (latest
  version wins), so applying a batch twice, or batches in another order,
  gives the same table.

Both publish their change at once (:mod:`tickline.sources.versions`): a reader
sees the whole old or the whole new table, also after an interrupted write.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.session import scratch_copy
from tickline.sources import versions


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], cleared: Sequence[str] = ()) -> None:
    """Writes ``df`` partitioned by ``partition_cols``, replacing only the
    partitions present in ``df`` or named in ``cleared``.

    The rows are rebalanced on the partition columns first: adaptive
    execution merges small output partitions (few files per table
    partition) and splits a hot one (a busy symbol-day) across tasks.
    """
    versions.replace(df.hint("rebalance", *partition_cols), path, partition_cols, cleared)


def read_partitions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a table written by write_partitions or merge_into with its
    declared schema (partition columns included in ``schema``)."""
    return versions.read(spark, path, schema)


def merge_into(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    *,
    keys: Sequence[str],
    partition_col: str,
    merge: Sequence[Column],
    schema: T.StructType,
    also_by: Sequence[str] = (),
    dates: list[dt.date] | None = None,
) -> list[dt.date]:
    """Upserts ``updates`` into the table at ``path``, which is created if
    there is none, and returns the touched values of ``partition_col``.  The
    table is partitioned by ``also_by`` and then ``partition_col``.

    ``merge`` are aggregate columns that combine the stored row and the
    update rows of one key (for example ``max(struct(version, ...))``);
    they must be commutative and idempotent.  ``schema`` is the stored
    schema, partition column included.  Only partitions touched by the
    updates are read and rewritten.

    ``updates`` are copied first, since they are read more than once.  A caller
    that has written them already names all ``dates`` in them, their values of
    ``partition_col``, and they are read from there.
    """
    parts = [*also_by, partition_col]
    updates = updates.select(*schema.names)
    with scratch_copy(updates, "updates") if dates is None else nullcontext(updates) as updates:
        touched = updates.select(*parts).distinct()
        if dates is None:
            dates = [r[0] for r in touched.select(partition_col).distinct().collect()]
        stored = read_partitions(spark, path, schema).where(F.col(partition_col).isin(dates))
        if also_by:
            stored = stored.join(touched, parts, "left_semi").select(*updates.columns)
        merged = stored.unionByName(updates).groupBy(*dict.fromkeys([*keys, *parts])).agg(*merge)
        write_partitions(merged.select(*schema.names), path, parts)
    return dates


def export_json(df: DataFrame, path: str, partition_col: str) -> None:
    """JSON Lines files, one folder per value of ``partition_col``; each
    exported folder replaces its previous contents."""
    (
        df.hint("rebalance", partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .json(path)
    )
