"""Row-ordered series features: returns, ranges, lags, differences and the
pair-table lags, history and chronological split.

Every window counts rows, not time: after a gap, "previous" means the
previous surviving row.  All of them run through
:func:`tickline.operators.sequence.series_window`, so they are partitioned
by key and time bucket rather than by key alone (or not at all).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickline.functions.numbers import no_negative_zero
from tickline.operators.bars import with_close_range, with_close_return
from tickline.operators.sequence import DAY_MS, chronological_split, series_window


def symbol_returns(bars: DataFrame, bucket_ms: int = DAY_MS) -> DataFrame:
    """Per symbol: price_change = close / previous close - 1."""
    return series_window(
        bars, keys=["symbol"], order=["open_time"], time_col="open_time", width=bucket_ms,
        compute=lambda f, w: with_close_return(f, "close", "price_change", w), back=1,
    )


def symbol_ranges(bars: DataFrame, bucket_ms: int = DAY_MS, rows: int = 3) -> DataFrame:
    """Per symbol: volatility = max - min of the last ``rows`` closes."""
    return series_window(
        bars, keys=["symbol"], order=["open_time"], time_col="open_time", width=bucket_ms,
        compute=lambda f, w: with_close_range(f, "close", "volatility", w, rows),
        back=rows - 1,
    )


def with_lags(frame: DataFrame, w: WindowSpec, column: str, lags: Sequence[int], prefix: str):
    for n in lags:
        frame = frame.withColumn(f"{prefix}{n}", F.lag(column, n).over(w))
    return frame


def symbol_lags(bars: DataFrame, lags: Sequence[int] = (1, 3), bucket_ms: int = DAY_MS):
    """Per symbol: lag_<n> = close of the bar n positions earlier."""
    return series_window(
        bars, keys=["symbol"], order=["open_time"], time_col="open_time", width=bucket_ms,
        compute=lambda f, w: with_lags(f, w, "close", lags, "lag_"), back=max(lags),
    )


def symbol_diffs(bars: DataFrame, bucket_ms: int = DAY_MS) -> DataFrame:
    """Per symbol: diff = close - previous close (never -0.0)."""

    def compute(f: DataFrame, w: WindowSpec) -> DataFrame:
        return f.withColumn("diff", no_negative_zero(F.col("close") - F.lag("close", 1).over(w)))

    return series_window(
        bars, keys=["symbol"], order=["open_time"], time_col="open_time", width=bucket_ms,
        compute=compute, back=1,
    )


PAIR_LAG_COLUMNS = ["BTC_lag_1", "BTC_lag_3", "ETH_lag_1", "ETH_lag_3"]


def pair_lags(
    features: DataFrame,
    assets: Sequence[str] = ("BTC", "ETH"),
    lags: Sequence[int] = (1, 3),
    bucket_ms: int = DAY_MS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Adds ``<ASSET>_lag_<n>`` (close n rows earlier in time_numeric order)."""

    def compute(f: DataFrame, w: WindowSpec) -> DataFrame:
        for a in assets:
            f = with_lags(f, w, f"{a}_close", lags, f"{a}_lag_")
        return f

    return series_window(
        features.withColumn("_ms", F.col("time_numeric") * 1000),
        keys=keys, order=["time_numeric"], time_col="_ms", width=bucket_ms,
        compute=compute, back=max(lags),
    ).drop("_ms")


def training_rows(
    features: DataFrame, fraction: float = 0.8, bucket_ms: int = DAY_MS
) -> DataFrame:
    """Feature rows with lags 1 and 3, rows lacking a lag removed, labelled
    'train' (first ``floor(fraction * n)`` by time) or 'test'."""
    lagged = pair_lags(features, bucket_ms=bucket_ms).na.drop(subset=PAIR_LAG_COLUMNS)
    return chronological_split(
        lagged.withColumn("_ms", F.col("time_numeric") * 1000),
        order=["time_numeric"], time_col="_ms", width=bucket_ms, fraction=fraction,
    ).drop("_ms")


def complete_minutes(pairs: DataFrame) -> DataFrame:
    """Pair minutes where both closes are present."""
    return pairs.where(F.col("BTC_close").isNotNull() & F.col("ETH_close").isNotNull())


def history_enrich(minutes: DataFrame, depth: int = 3, bucket_ms: int = DAY_MS) -> DataFrame:
    """Attaches the ``depth`` latest strictly earlier minutes, newest first,
    as ``history`` (array of structs); minutes with fewer are dropped."""

    def compute(f: DataFrame, w: WindowSpec) -> DataFrame:
        entry = F.struct("time_numeric", "BTC_close", "ETH_close")
        return f.withColumn(
            "history",
            F.reverse(F.collect_list(entry).over(w.rowsBetween(-depth, -1))),
        )

    out = series_window(
        minutes.withColumn("_ms", F.col("time_numeric") * 1000),
        keys=[], order=["time_numeric"], time_col="_ms", width=bucket_ms,
        compute=compute, back=depth,
    )
    return out.where(F.size("history") == depth).select(
        "time_numeric", "BTC_close", "ETH_close", "history"
    )


def serving_lags(minutes: DataFrame, bucket_ms: int = DAY_MS) -> DataFrame:
    """The live path's as-written lags, which look forward: lag_1 is the next
    minute's close and lag_3 the third next.  Minutes without three later
    minutes give no row."""

    def compute(f: DataFrame, w: WindowSpec) -> DataFrame:
        for a in ("BTC", "ETH"):
            f = f.withColumn(f"{a}_lag_1", F.lead(f"{a}_close", 1).over(w))
            f = f.withColumn(f"{a}_lag_3", F.lead(f"{a}_close", 3).over(w))
        return f.withColumn("_ahead", F.count(F.lit(1)).over(w.rowsBetween(1, 3)))

    out = series_window(
        minutes.withColumn("_ms", F.col("time_numeric") * 1000),
        keys=[], order=["time_numeric"], time_col="_ms", width=bucket_ms,
        compute=compute, forward=3,
    )
    return out.where(F.col("_ahead") == 3).select(
        "time_numeric", "BTC_close", "ETH_close", *PAIR_LAG_COLUMNS
    )


def horizon_labels(
    training: DataFrame, horizon: int = 1, fraction: float = 0.8, bucket_ms: int = DAY_MS
) -> DataFrame:
    """label = BTC_close ``horizon`` rows later; rows without one are
    dropped and the chronological split is applied afresh."""
    return horizon_training(training, horizon, fraction, bucket_ms).select(
        "time_numeric", "BTC_close", "label", "split"
    )


def horizon_training(
    training: DataFrame, horizon: int = 1, fraction: float = 0.8, bucket_ms: int = DAY_MS
) -> DataFrame:
    """Every training column plus label = BTC_close ``horizon`` rows later,
    with rows lacking a label dropped and the split applied afresh."""
    labelled = later_close(training, horizon, bucket_ms).drop("split")
    return chronological_split(
        labelled, order=["time_numeric"], time_col=F.col("time_numeric") * 1000, width=bucket_ms,
        fraction=fraction,
    )


def later_close(rows: DataFrame, horizon: int = 1, bucket_ms: int = DAY_MS, keys: Sequence[str] = ()) -> DataFrame:
    """``rows`` with label = BTC_close ``horizon`` rows later; rows lacking
    one are dropped."""
    if horizon == 0:
        return rows.withColumn("label", F.col("BTC_close"))
    return series_window(
        rows, keys=keys, order=["time_numeric"], time_col=F.col("time_numeric") * 1000, width=bucket_ms,
        compute=lambda f, w: f.withColumn("label", F.lead("BTC_close", horizon).over(w)),
        forward=horizon,
    ).where(F.col("label").isNotNull())
