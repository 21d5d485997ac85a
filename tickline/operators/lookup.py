"""As-of lookups: the latest row of a series, or the next one, at times that
are not its rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.times import floor_div


def latest_as_of(
    events: DataFrame, series: DataFrame, *, time_col: str, values: Sequence[str], width: int, keys: Sequence[str] = ()
) -> DataFrame:
    """``events`` with the ``values`` of the latest ``series`` row of the same
    ``keys`` whose ``time_col`` is not after the event's; null without one.

    ``time_col`` is an integer on both sides and ``width`` a stretch of it.
    Both sides are cut into buckets of that width, so a key with most rows
    spreads over many tasks.  Events before the first series row of their
    bucket take the last one of an earlier bucket, from a list with one row per
    key and bucket; gaps may be of any length.  Of series rows at one time, the
    one with the largest values counts.  Keys match null with null.
    """
    keys, bucket = list(keys), floor_div(time_col, width)
    value, event = F.struct(time_col, *values), F.struct(*events.columns)
    key_columns = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
    place = [f"_key{i}" for i in range(len(keys))]
    # Nested so that the event's own columns can have any name.
    points = series.where(F.col(time_col).isNotNull()).select(*key_columns, bucket.alias("_bucket"), F.col(time_col).alias("_time"), value.alias("_value"))
    asked = events.select(*key_columns, bucket.alias("_bucket"), F.col(time_col).alias("_time"), event.alias("_event"))
    both = points.unionByName(asked, allowMissingColumns=True)
    # At equal times series rows come first.
    order = Window.partitionBy(*place, "_bucket").orderBy("_time", F.col("_event").isNotNull(), "_value")
    within = both.withColumn("_found", F.last("_value", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy(*place).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        both.groupBy(*place, "_bucket").agg(F.max("_value").alias("_end"))
        .withColumn("_before", F.last("_end", ignorenulls=True).over(earlier))
        .select(*[F.col(k).alias(f"{k}_of") for k in [*place, "_bucket"]], "_before")
    )
    match = reduce(and_, [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in [*place, "_bucket"]])
    found = F.coalesce("_found", "_before")
    return within.where("_event is not null").join(ends, match, "left").select("_event.*", *[found[v].alias(v) for v in values])


def first_after(
    events: DataFrame, series: DataFrame, *, time_col: str, order: str, values: Sequence[str], width: int, keys: Sequence[str] = ()
) -> DataFrame:
    """``events`` with the ``values`` of the first ``series`` row of the same
    ``keys`` that is later than the event; null without one.

    Of rows at one time, the one with the smallest ``order``, an integer,
    counts.  This is ``latest_as_of`` with time running backwards.
    """
    found = latest_as_of(
        events.select(*keys, (-F.col(time_col) - 1).alias("_back"), F.struct(*events.columns).alias("_asked")),
        series.select(*keys, (-F.col(time_col)).alias("_back"), (-F.col(order)).alias("_first"), F.struct(*values).alias("_next")),
        time_col="_back", values=["_first", "_next"], width=width, keys=keys,
    )
    return found.select("_asked.*", *[F.col("_next")[v].alias(v) for v in values])
