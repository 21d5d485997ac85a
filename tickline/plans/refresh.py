"""Upkeep of the stored feature table, download by download.

A download changes the minutes it brings and, because returns and ranges look
back, the two aligned minutes after each.  Only these are computed again, from
the stored minutes around them, and compared with what they were.  Downloads
that wait are taken in many runs at a time.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions.numbers import parse_decimal
from tickline.functions.times import epoch_ms_to_timestamp, epoch_seconds, floor_div, utc_date
from tickline.operators.bars import pair_features
from tickline.operators.changes import dates_around, parts_around, reached
from tickline.operators.sequence import HOUR_MS
from tickline.plans.features import FEATURE_TABLE
from tickline.schemas import PAIR
from tickline.session import fresh_path, scratch_copy
from tickline.sources import versions
from tickline.sources.landed import read_table
from tickline.sources.sinks import merge_into, read_partitions, write_partitions

#: Earlier minutes that a feature row is computed from.
LOOK_BACK = 2
#: Runs that are computed in one pass.
RUNS_AT_ONCE = 1000

_BAR = T.StructType(
    [
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("close", T.StringType()),
        T.StructField("volume", T.StringType()),
    ]
)
PAIR_BARS = T.StructType(
    [T.StructField("open_time", T.LongType()), *[T.StructField(a, _BAR) for a in PAIR], T.StructField("date", T.DateType())]
)
RUN_LOG = T.StructType(
    [
        T.StructField("run_hour", T.TimestampType()),
        *[T.StructField(c, T.LongType()) for c in ("added", "changed", "removed", "total")],
        T.StructField("date", T.DateType()),
    ]
)
VALUES = [f.name for f in FEATURE_TABLE.fields if f.name not in ("time_numeric", "date")]
#: What each run changed: the minute's new feature row, null where it has none any more.
HISTORY = T.StructType(
    [
        T.StructField("run_hour", T.TimestampType()),
        T.StructField("time_numeric", T.LongType()),
        T.StructField("new", T.StructType([FEATURE_TABLE[c] for c in VALUES])),
        T.StructField("date", T.DateType()),
    ]
)
RUN_COLUMNS = ["run_hour", "added", "changed", "removed", "total"]


def _aligned(pairs: DataFrame, *others: str) -> DataFrame:
    """Minutes that both assets have a bar of, with parsed numbers."""
    for asset in PAIR:
        pairs = pairs.where(F.col(asset).isNotNull())
    return pairs.select(
        *others, "open_time", "date", epoch_ms_to_timestamp("open_time").alias("timestamp"), epoch_seconds("open_time").alias("time_numeric"),
        *[parse_decimal(F.col(a)[m]).alias(f"{a}_{m}") for a in PAIR for m in ("close", "volume")],
    )


def refresh_features(spark: SparkSession, landed: DataFrame, run_hour: dt.datetime, base: str) -> None:
    """Brings the feature table under ``base`` up to date with the ``landed``
    candles, and logs what that changed under ``run_hour``."""
    refresh_runs(spark, landed.withColumn("run_hour", F.lit(run_hour)), [run_hour], base)


def refresh_runs(spark: SparkSession, landed: DataFrame, hours: Sequence[dt.datetime], base: str) -> None:
    """The same for several runs, ``hours``, in one pass; ``landed`` names the
    ``run_hour`` of each candle.

    Every run is compared with the state that the one before it left, and its
    changed rows are stored, so the table can be read as it was after any run.
    The bars are merged last: runs that are repeated after they stopped in
    between find the same changes again; repeated after they ended, they find
    none and leave the log alone.
    """
    pairs = f"{base}/pairs"
    bars = [F.max(F.when(F.col("symbol") == symbol, F.struct("landed_at", "close", "volume"))).alias(asset) for asset, symbol in PAIR.items()]
    found = landed.where(F.col("symbol").isin(list(PAIR.values()))).groupBy("run_hour", "open_time").agg(*bars)
    with scratch_copy(found.withColumn("date", utc_date("open_time")), "landed") as updates:
        dates = [r[0] for r in updates.select("date").distinct().collect()]
        stored = {dt.date.fromisoformat(name.removeprefix("date=")) for name in versions.partitions(spark, pairs)}
        before = read_partitions(spark, pairs, PAIR_BARS)
        near = dates_around(_aligned(before), [*stored.union(dates)], dates, LOOK_BACK)
        with scratch_copy(_states(before.where(F.col("date").isin(near)), updates), "states") as states:
            with scratch_copy(_changes(spark, states), "changes") as changes:
                _publish(spark, changes, hours, base)
        merge_into(spark, updates, pairs, keys=["open_time"], partition_col="date", merge=[F.max(a).alias(a) for a in PAIR], schema=PAIR_BARS)


def _states(before: DataFrame, updates: DataFrame) -> DataFrame:
    """What is known of each minute ``since`` a run (null: since before all
    of them) and ``until`` another changes it."""
    runs = Window.partitionBy("open_time").orderBy(F.asc_nulls_first("since"))
    rows = updates.withColumnRenamed("run_hour", "since").unionByName(before.withColumn("since", F.lit(None).cast("timestamp")))
    return rows.select(
        "open_time", "date", floor_div("open_time", HOUR_MS).alias("part"), "since", F.lead("since").over(runs).alias("until"),
        *[F.max(a).over(runs.rowsBetween(Window.unboundedPreceding, 0)).alias(a) for a in PAIR],
    )


def _changes(spark: SparkSession, states: DataFrame) -> DataFrame:
    """Per run and minute the feature row before and after it, if they differ."""
    since, until, run = F.col("since"), F.col("until"), F.col("run_hour")
    changed, born = defaultdict(set), defaultdict(dict)
    for hour, part in states.where(since.isNotNull()).select("since", "part").distinct().collect():
        changed[hour].add(part)
    first = F.min(F.struct(since.isNotNull(), "since"))["since"].alias("since")
    complete = states.where(" and ".join(f"{a} is not null" for a in PAIR)).groupBy("open_time", "part").agg(first)
    for hour, part, count in complete.groupBy("since", "part").count().collect():
        born[hour][part] = count
    wanted = [(hour, part, after) for hour, parts in parts_around(changed, born, LOOK_BACK).items() for part in parts for after in (False, True)]
    needed = spark.createDataFrame(wanted, "run_hour timestamp, part long, after boolean")
    known = F.when(F.col("after"), (since.isNull() | (since <= run)) & (until.isNull() | (run < until))).otherwise(
        (since.isNull() | (since < run)) & (until.isNull() | (run <= until))
    )
    seen = states.join(needed, "part").where(known).withColumn("changed", F.coalesce(since == run, F.lit(False)))
    rows = _aligned(seen, "run_hour", "after", "changed")
    again = reached(rows.where("after"), "open_time", LOOK_BACK, keys=["run_hour"]).select("run_hour", "time_numeric")
    features = pair_features(rows.drop("changed"), keys=["run_hour", "after"]).join(again, ["run_hour", "time_numeric"], "left_semi")
    values = F.struct(*VALUES)
    compared = features.groupBy("run_hour", "time_numeric").agg(
        F.max(F.when(~F.col("after"), values)).alias("old"), F.max(F.when(F.col("after"), values)).alias("new")
    )
    return compared.where(~F.col("old").eqNullSafe(F.col("new"))).withColumn("date", utc_date(F.col("time_numeric") * 1000))


def _publish(spark: SparkSession, changes: DataFrame, hours: Sequence[dt.datetime], base: str) -> None:
    """Writes the log, then each run's changed rows, then the table."""
    table, history, log = (f"{base}/{name}" for name in ("features", "history", "log"))
    counts = {r["run_hour"]: r for r in changes.groupBy("run_hour").agg(
        F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("new").isNull()).alias("removed"), F.count(F.lit(1)).alias("all")
    ).collect()}
    dates = [r["date"] for r in changes.select("date").distinct().collect()]
    net = changes.groupBy("time_numeric", "date").agg(
        F.min(F.struct("run_hour", "old"))["old"].alias("old"), F.max(F.struct("run_hour", "new"))["new"].alias("new")
    )
    stored = read_partitions(spark, table, FEATURE_TABLE)
    kept = stored.where(F.col("date").isin(dates)).join(net, "time_numeric", "left_anti")
    total = stored.where(~F.col("date").isin(dates)).count() + kept.count() + net.where("old is not null").count()
    done = read_partitions(spark, log, RUN_LOG)
    logged = {r["run_hour"] for r in done.where(F.col("run_hour").isin(list(hours))).select("run_hour").collect()}
    entries = []
    for hour in sorted(hours):
        added, removed, everything = (counts[hour][c] if hour in counts else 0 for c in ("added", "removed", "all"))
        total += added - removed
        if everything or hour not in logged:
            entries.append((hour, added, everything - added - removed, removed, total, hour.date()))
    if entries:
        same_days = done.where(F.col("date").isin([e[-1] for e in entries]) & ~F.col("run_hour").isin([e[0] for e in entries]))
        write_partitions(same_days.unionByName(spark.createDataFrame(entries, RUN_LOG)), log, ["date"])
    if counts:
        earlier = read_partitions(spark, history, HISTORY).where(F.col("date").isin(dates)).join(changes, ["run_hour", "time_numeric"], "left_anti")
        write_partitions(earlier.select(*HISTORY.names).unionByName(changes.select(*HISTORY.names)), history, ["date"])
        fresh = net.where("new is not null").select("time_numeric", "date", "new.*")
        write_partitions(kept.unionByName(fresh).select(*FEATURE_TABLE.names), table, ["date"], cleared=[f"date={d}" for d in dates])


def features_after(spark: SparkSession, base: str, run_hour: dt.datetime) -> DataFrame:
    """The feature table as the run of ``run_hour`` left it."""
    changes = read_partitions(spark, f"{base}/history", HISTORY).where(F.col("run_hour") <= F.lit(run_hour))
    latest = changes.groupBy("time_numeric", "date").agg(F.max(F.struct("run_hour", "new"))["new"].alias("new"))
    return latest.where("new is not null").select("time_numeric", "date", "new.*").select(*FEATURE_TABLE.names)


def replay_downloads(spark: SparkSession, bars: DataFrame, base: str) -> DataFrame:
    """Refreshes the table once per UTC hour in which pair candles landed,
    in order and many hours at a time, and returns the run log."""
    pair = bars.where(F.col("symbol").isin(list(PAIR.values()))).withColumn("run_hour", F.date_trunc("hour", "landed_at"))
    hours = [r[0] for r in pair.select("run_hour").where("run_hour is not null").distinct().orderBy("run_hour").collect()]
    for start in range(0, len(hours), RUNS_AT_ONCE):
        some = hours[start : start + RUNS_AT_ONCE]
        refresh_runs(spark, pair.where(F.col("run_hour").between(F.lit(some[0]), F.lit(some[-1]))), some, base)
    return read_partitions(spark, f"{base}/log", RUN_LOG).select(*RUN_COLUMNS)


def feature_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each hour's downloads changed in the stored BTC/ETH feature table."""
    return replay_downloads(spark, read_table(spark, tables_dir, "kline_bars"), fresh_path(spark, "refresh"))
