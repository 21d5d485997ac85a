"""Live signals as they were issued, against what they would be today.

Bars come late and get revised after a signal is out.  To tell what was known
at that moment, every closed bar of the feed is kept with its arrival, and the
live table's earlier states are worked out from these.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.functions.times import epoch_seconds, floor_div
from tickline.operators.sequence import DAY_MS
from tickline.plans.features import training_from
from tickline.plans.live import TRAINED_SPEC, batch_history, score_rows
from tickline.plans.models import fit_on_train
from tickline.schemas import PAIR
from tickline.session import fresh_path, materialize
from tickline.streaming import feed as feed_ops
from tickline.streaming import jobs

MEASURES = [f"{a}_{m}" for a in PAIR for m in ("close", "volume")]
LAGS = [f"{a}_lag_{n}" for a in PAIR for n in (1, 2, 3)]
COMPLETE = "BTC_close is not null and ETH_close is not null"
ISSUED = ", ".join(["open_time long", "received_at timestamp", *[f"{c} double" for c in [*MEASURES, *LAGS]]])


def minute_states(bars: DataFrame) -> DataFrame:
    """What the live table held for each minute, one row per change:
    ``open_time``, the message that made it so (``received_at``, ``msg_id``),
    closes and volumes.  Messages that change nothing leave no row."""
    updates = feed_ops.live_updates(bars)
    arrival = [F.coalesce(*[f"{a}.{c}" for a in PAIR]).alias(c) for c in ("received_at", "msg_id")]
    values = [F.when(F.col(a).isNotNull(), F.struct(f"{a}.close", f"{a}.volume")).alias(a) for a in PAIR]
    order = Window.partitionBy("open_time").orderBy("received_at", "msg_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    held = updates.select("open_time", *arrival, *values).select(
        "open_time", "received_at", "msg_id", F.struct(*[F.last(a, ignorenulls=True).over(so_far).alias(a) for a in PAIR]).alias("state")
    )
    changed = held.withColumn("before", F.lag("state").over(order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select("open_time", "received_at", "msg_id", *[F.col(f"state.{c.replace('_', '.')}").alias(c) for c in MEASURES])


def days_to_search(states: DataFrame, depth: int = 3) -> DataFrame:
    """For every ``day`` the days (``searched``) that hold the ``depth``
    complete minutes before any of its minutes, as known when that one became
    complete.

    A day with a minute that was complete by then, and stayed so, is sure to
    give one.  So the search ends at the ``depth``-th such day; days first
    complete after all minutes in question are passed over.  Only one row per
    day is ordered as a whole.
    """
    moment = F.struct("received_at", "msg_id")
    minutes = states.groupBy("open_time").agg(
        F.min(F.when(F.expr(COMPLETE), moment)).alias("first"), F.max(F.struct(moment.alias("at"), F.expr(COMPLETE).alias("complete"))).alias("last")
    ).where("first is not null")
    days = minutes.groupBy(floor_div("open_time", DAY_MS).alias("day")).agg(
        F.min("first").alias("first"), F.max("first").alias("latest"), F.min(F.when(F.col("last.complete"), F.col("last.at"))).alias("settled")
    )
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.withColumn("earlier", F.collect_list(F.struct("day", "first", "settled")).over(before))
    sure = F.filter("earlier", lambda d: d["settled"] <= F.col("first"))
    ends = earlier.withColumn("end", F.when(F.size(sure) >= depth, F.element_at(sure, -depth)["day"]))
    useful = F.filter("earlier", lambda d: (d["first"] <= F.col("latest")) & (F.col("end").isNull() | (d["day"] >= F.col("end"))))
    return ends.select("day", F.explode(F.concat(F.transform(useful, lambda d: d["day"]), F.array("day"))).alias("searched"))


def issued_minutes(states: DataFrame) -> DataFrame:
    """Each minute as it was when both closes were first there, with the
    closes of the three latest earlier minutes that were complete then.

    Every day is worked out on its own, from its states and those of the
    days that ``days_to_search`` names."""

    def find(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["open_time", "arrival_us", "msg_id"])
        minutes, found = [], []  # (moments, closes) of each minute so far
        for open_time, changes in rows.groupby("open_time", sort=True):
            moments = list(zip(changes["arrival_us"], changes["msg_id"]))
            closes = list(zip(changes["BTC_close"], changes["ETH_close"]))
            complete = changes[["BTC_close", "ETH_close"]].notna().all(axis=1).to_numpy()
            if complete.any() and open_time // DAY_MS == key[0]:
                at = int(complete.argmax())
                known = list(_known(minutes, moments[at]))
                lags = [known[n][i] if n < len(known) else None for i in range(2) for n in range(3)]
                row = changes.iloc[at]
                found.append([open_time, row["received_at"], *row[MEASURES], *lags])
            minutes.append((moments, closes, complete))
        return pd.DataFrame(found, columns=["open_time", "received_at", *MEASURES, *LAGS]).astype(dict.fromkeys([*MEASURES, *LAGS], "float64"))

    placed = states.withColumn("arrival_us", F.unix_micros("received_at")).withColumn("searched", floor_div("open_time", DAY_MS))
    return placed.join(days_to_search(states), "searched").groupBy("day").applyInPandas(find, ISSUED)


def _known(minutes: list[tuple], moment: tuple[int, int], depth: int = 3) -> Iterator[tuple[float, float]]:
    """Closes of the latest ``depth`` minutes that were complete at ``moment``, newest first."""
    for moments, closes, complete in reversed(minutes):
        at = bisect_right(moments, moment) - 1
        if at >= 0 and complete[at]:
            yield closes[at]
            depth -= 1
            if not depth:
                return


def revised_signals(model: PipelineModel, bars: DataFrame) -> DataFrame:
    """Every minute that was once complete: the model's prediction and signal
    when it first was, and from the table after all ``bars``.  Minutes short
    of a feature have neither; ``changed`` tells whether the signals differ."""
    issued = materialize(issued_minutes(materialize(minute_states(bars), "minute-states")), "issued")
    issued = issued.withColumn("time_numeric", epoch_seconds("open_time"))
    latest = feed_ops.live_updates(bars).groupBy("open_time").agg(*[F.max(a).alias(a) for a in PAIR])
    final = materialize(batch_history(feed_ops.live_rows_from_state(latest)), "final")

    def signals(rows: DataFrame, when: str) -> DataFrame:
        scored = score_rows(model, TRAINED_SPEC, rows.where("BTC_lag_3 is not null").select("time_numeric", *MEASURES, *LAGS))
        return scored.select(
            "time_numeric", F.col("BTC_close_prediction").alias(f"{when}_prediction"), F.col("BTC_buy_sell_signal").alias(f"{when}_signal")
        )

    both = issued.select("time_numeric", F.col("received_at").alias("issued_at"))
    for rows, when in ((issued, "issued"), (final, "final")):
        both = both.join(signals(rows, when), "time_numeric", "left")
    return both.withColumn("changed", ~F.col("issued_signal").eqNullSafe(F.col("final_signal")))


def capture_bars(
    spark: SparkSession, tables_dir: str, base: str, max_files: int | None = None, every: str | None = None
):
    """Adds the pair's closed bars that arrived since the last run to those
    kept under ``base``, each once, also after a restart."""
    return jobs.stream_closed_bars(
        spark, tables_dir, f"{base}/bars", f"{base}/checkpoint", symbols=list(PAIR.values()), max_files=max_files, every=every
    )


def signal_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which live signals would be different today, because bars came late or
    were revised after the signal was issued."""
    base = fresh_path(spark, "revisions")
    capture_bars(spark, tables_dir, base)
    return revised_signals(fit_on_train(training_from(spark, tables_dir)), spark.read.parquet(f"{base}/bars"))
