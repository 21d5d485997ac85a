"""The bucketed series windows equal one global window, whatever the bucket
width, gaps and empty buckets; the row index and split are exact."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickline.operators.sequence import chronological_split, series_window, with_row_index


def _series(spark, seed: int, keys: int = 3, rows: int = 120):
    rng = random.Random(seed)
    data = []
    for k in range(keys):
        t = 0
        for i in range(rng.randint(1, rows)):
            t += rng.choice([1, 1, 1, 2, 5, 17, 60])
            value = None if rng.random() < 0.05 else float(rng.randint(1, 100))
            data.append((f"k{k}", t, i, value))
    return spark.createDataFrame(data, "key string, t bigint, id int, v double")


def _compute(frame, w):
    f3 = w.rowsBetween(-2, 0)
    return (
        frame.withColumn("lag1", F.lag("v", 1).over(w))
        .withColumn("lag3", F.lag("v", 3).over(w))
        .withColumn("lead2", F.lead("v", 2).over(w))
        .withColumn("n3", F.count("v").over(f3))
        .withColumn("hi3", F.max("v").over(f3))
    )


COLS = ["key", "t", "lag1", "lag3", "lead2", "n3", "hi3"]


@pytest.mark.parametrize("seed,width", [(1, 3), (2, 7), (3, 50), (4, 1000)])
def test_bucketed_window_equals_global_window(spark, seed, width):
    df = _series(spark, seed)
    bucketed = series_window(
        df, keys=["key"], order=["t"], time_col="t", width=width, compute=_compute,
        back=3, forward=2,
    ).select(*COLS)
    global_w = Window.partitionBy("key").orderBy("t")
    expected = _compute(df, global_w).select(*COLS)
    assert sorted(bucketed.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("seed,width", [(5, 4), (6, 40)])
def test_row_index_and_split_are_exact(spark, seed, width):
    df = _series(spark, seed, keys=1)
    indexed = with_row_index(df, keys=[], order=["t"], time_col="t", width=width, total_col="n")
    expected = df.withColumn("expected", F.row_number().over(Window.orderBy("t")) - 1)
    joined = indexed.join(expected.select("t", "expected"), "t")
    assert joined.where(F.col("row_index") != F.col("expected")).count() == 0
    n = df.count()
    split = chronological_split(df, order=["t"], time_col="t", width=width, fraction=0.8)
    assert split.where("split = 'train'").count() == int(0.8 * n)
    last_train = split.where("split = 'train'").agg(F.max("t")).first()[0]
    first_test = split.where("split = 'test'").agg(F.min("t")).first()[0]
    assert first_test is None or last_train < first_test


def test_changing_a_later_bar_never_changes_an_earlier_lag(spark):
    df = _series(spark, 9, keys=1, rows=60)
    later = df.agg(F.max("t")).first()[0]
    changed = df.withColumn("v", F.when(F.col("t") == later, F.lit(-1.0)).otherwise(F.col("v")))
    def lags(frame):
        return series_window(
            frame, keys=["key"], order=["t"], time_col="t", width=5,
            compute=lambda f, w: f.withColumn("lag1", F.lag("v", 1).over(w)), back=1,
        ).where(F.col("t") < later).select("t", "lag1")

    assert sorted(lags(df).collect()) == sorted(lags(changed).collect())
