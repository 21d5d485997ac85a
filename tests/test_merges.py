"""Tables change all at once, whatever happens to the writer."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.session import fresh_path
from tickline.sources import files, sinks, versions

SCHEMA = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.LongType()), T.StructField("day", T.IntegerType())])


def merge(spark, path, rows):
    return sinks.merge_into(
        spark, spark.createDataFrame(rows, SCHEMA), path, keys=["key"], partition_col="day",
        merge=[F.max("value").alias("value")], schema=SCHEMA,
    )


def stored(spark, path):
    return sorted(map(tuple, sinks.read_partitions(spark, path, SCHEMA).collect()))


def test_an_interrupted_merge_changes_nothing(spark, monkeypatch):
    path, publish = fresh_path(spark, "merged"), files.publish_text
    first = [(1, 10, 1), (2, 20, 1), (4, 40, 2)]
    assert merge(spark, path, first) == [1, 2]
    before = sinks.read_partitions(spark, path, SCHEMA)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(files, "publish_text", stop)
    with pytest.raises(RuntimeError):
        merge(spark, path, [(1, 11, 1), (3, 30, 1)])
    assert stored(spark, path) == first
    monkeypatch.setattr(files, "publish_text", publish)
    for _ in range(2):
        assert merge(spark, path, [(1, 11, 1), (3, 30, 1)]) == [1]
    assert stored(spark, path) == [(1, 11, 1), (2, 20, 1), (3, 30, 1), (4, 40, 2)]
    # A reader that planned before the merge still gets the table of then.
    assert sorted(map(tuple, before.collect())) == first


def test_of_two_writers_one_has_to_repeat(spark, monkeypatch):
    path, latest = fresh_path(spark, "contended"), versions.latest
    merge(spark, path, [(1, 10, 1)])
    seen = latest(spark, path)
    merge(spark, path, [(2, 20, 1)])
    monkeypatch.setattr(versions, "latest", lambda *_: seen)
    with pytest.raises(Exception, match="exist"):
        merge(spark, path, [(3, 30, 1)])
    monkeypatch.setattr(versions, "latest", latest)
    assert stored(spark, path) == [(1, 10, 1), (2, 20, 1)]


def test_replaced_copies_are_deleted(spark, monkeypatch):
    """Many merges of one day take no more space than a few."""
    path = fresh_path(spark, "level")
    monkeypatch.setattr(versions, "KEEP_SECONDS", 0.0)
    counts = []
    for value in range(5):
        merge(spark, path, [(1, value, 1), (2, value, 2)][: 1 + (value == 0)])
        counts.append(len(glob.glob(f"{path}/**/*.parquet", recursive=True)) + len(glob.glob(f"{path}/versions/*")))
    assert stored(spark, path) == [(1, 4, 1), (2, 0, 2)]
    assert counts[1:] == [counts[1]] * 4


def test_cleared_partitions_go(spark):
    path = fresh_path(spark, "cleared")
    assert stored(spark, path) == []
    merge(spark, path, [(1, 10, 1), (2, 20, 2), (3, 30, 3)])
    sinks.write_partitions(spark.createDataFrame([(5, 50, 2)], SCHEMA), path, ["day"], cleared=["day=1", "day=2"])
    assert stored(spark, path) == [(3, 30, 3), (5, 50, 2)]
