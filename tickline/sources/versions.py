"""Partitioned tables whose changes appear all at once.

A change writes whole partitions into a folder of its own and then publishes
a version: a small file that lists the partitions that make up the table.
Readers take the latest version, so they see all of a change or nothing of
it, also while it is written and after it was interrupted.  Two changes at a
time can't both publish the same version; the later one fails and can be
repeated.

    <table>/data/commit=<id>/<column>=<value>/*.parquet
    <table>/versions/<number>
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickline.sources import files

#: How long replaced partitions stay for readers that still use them.
KEEP_SECONDS = 3600.0

# Folders that this process wrote, and what of them is replaced, since when.
_written: set[str] = set()
_replaced: list[tuple[float, str]] = []


def latest(spark: SparkSession, path: str) -> tuple[int, dict[str, dict]]:
    """Number and content of the latest version; 0 without any.  The content
    has, per commit, its ``partitions`` and whether these are all it wrote."""
    numbers = [int(name) for name in files.names(spark, f"{path}/versions/*") if name.isdigit()]
    if not numbers:
        return 0, {}
    return max(numbers), json.loads(files.read_text(spark, f"{path}/versions/{max(numbers):012d}"))


def partitions(spark: SparkSession, path: str) -> list[str]:
    """The table's partitions, such as ``date=2026-03-01``."""
    return sorted(name for commit in latest(spark, path)[1].values() for name in commit["partitions"])


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The latest version, without rows if there is none.  ``schema`` names
    the columns to read, partition columns included."""
    folders = []
    for commit, content in latest(spark, path)[1].items():
        folder = f"{path}/data/commit={commit}"
        folders += [folder] if content["whole"] else [f"{folder}/{name}" for name in content["partitions"]]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders).select(*schema.names)


def replace(df: DataFrame, path: str, columns: Sequence[str], cleared: Iterable[str] = ()) -> None:
    """Replaces the partitions that ``df`` has rows of, and drops those in
    ``cleared`` that it has none of; all others stay as they are."""
    spark, commit = df.sparkSession, uuid.uuid4().hex[:12]
    before, content = latest(spark, path)
    folder = f"{path}/data/commit={commit}"
    _written.add(folder)
    df.write.partitionBy(*columns).parquet(folder)
    new = files.names(spark, folder + "".join(f"/{column}=*" for column in columns), len(columns))
    gone, kept = {*new, *cleared}, {}
    stale = []
    for old, had in content.items():
        stay = [name for name in had["partitions"] if name not in gone]
        if stay:
            kept[old] = {"partitions": stay, "whole": had["whole"] and len(stay) == len(had["partitions"])}
        stale += [f"{path}/data/commit={old}/{name}" for name in had["partitions"] if name in gone]
    if new:
        kept[commit] = {"partitions": sorted(new), "whole": True}
    files.publish_text(spark, json.dumps(kept), f"{path}/versions/{before + 1:012d}")
    _written.add(f"{path}/versions/{before + 1:012d}")
    _clean(spark, [*stale, f"{path}/versions/{before:012d}"])


def _clean(spark: SparkSession, stale: Iterable[str]) -> None:
    """Deletes what this process wrote and what was replaced long enough ago."""
    now = time.monotonic()
    _replaced.extend((now, name) for name in stale if _commit_of(name) in _written)
    while _replaced and _replaced[0][0] <= now - KEEP_SECONDS:
        files.remove(spark, _replaced.pop(0)[1])


def _commit_of(name: str) -> str:
    """The commit folder of a partition; a version file stands for itself."""
    table, data, rest = name.rpartition("/data/commit=")
    return f"{table}{data}{rest.split('/')[0]}" if data else name
