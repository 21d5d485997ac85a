"""Trading signals and the long-or-flat backtest.

* buy/sell: buy (true) when the predicted close exceeds the actual one; a
  tie is a sell.
* position: the previous row's signal as 0/1, starting flat.
* profit: (close - previous close) x position, without fees.
* direction labels and exit signals on trades, against the symbol's
  previous trade.

Per-model and per-symbol windows go through ``series_window``, so one busy
model or symbol is split over its time buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickline.functions.numbers import no_negative_zero
from tickline.functions.times import epoch_ms_to_timestamp, epoch_seconds, floor_div
from tickline.operators.sequence import DAY_MS, HOUR_MS, series_window


def buy_signal(prediction: Column | str, close: Column | str) -> Column:
    """True when the prediction is above the close (a tie is false)."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    c = F.col(close) if isinstance(close, str) else close
    return p > c


def with_positions(
    signals: DataFrame,
    keys: Sequence[str] = ("model_version",),
    order: str = "time_numeric",
    bucket_ms: int = DAY_MS,
    profit: bool = True,
) -> DataFrame:
    """Adds position (previous row's signal as 0/1, 0 on the first row) and,
    if ``profit``, profit = (close - previous close) x position (null on the
    first row, never -0.0)."""

    def compute(f: DataFrame, w: WindowSpec) -> DataFrame:
        f = f.withColumn("_prev_signal", F.lag("signal", 1).over(w))
        f = f.withColumn(
            "position", F.coalesce(F.col("_prev_signal").cast("int"), F.lit(0))
        )
        if profit:
            f = f.withColumn(
                "profit",
                no_negative_zero(
                    (F.col("close") - F.lag("close", 1).over(w)) * F.col("position")
                ),
            )
        return f.drop("_prev_signal")

    return series_window(
        signals.withColumn("_ms", F.col(order) * 1000),
        keys=list(keys), order=[order], time_col="_ms", width=bucket_ms,
        compute=compute, back=1,
    ).drop("_ms")


def direction_labels(trades: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Per symbol in (trade_time, trade_id) order: prev_price and label = 1
    when price > prev_price else 0.  Each symbol's first trade is dropped.

    ``trades`` holds trade_id, symbol, trade_time and a non-null price.  It
    may hold copies of a trade: they follow each other in that order, so all
    but the first are dropped here, without a shuffle of their own.
    """

    def compute(f: DataFrame, w: WindowSpec) -> DataFrame:
        return f.withColumns({"prev_price": F.lag("price", 1).over(w), "_prev_id": F.lag("trade_id", 1).over(w)})

    out = series_window(
        trades, keys=["symbol"], order=["trade_time", "trade_id"], time_col="trade_time",
        width=bucket_ms, compute=compute, back=1,
    ).where(F.col("prev_price").isNotNull() & ~F.col("trade_id").eqNullSafe(F.col("_prev_id")))
    return out.select(
        "trade_id",
        "symbol",
        epoch_ms_to_timestamp("trade_time").alias("time"),
        epoch_seconds("trade_time").alias("time_numeric"),
        "price",
        "prev_price",
        F.when(F.col("price") > F.col("prev_price"), 1).otherwise(0).cast("int").alias("label"),
    )


def exit_signal(
    price: Column | str,
    prev_price: Column | str,
    take_profit: float = 0.05,
    stop_loss: float = 0.02,
) -> Column:
    """'SELL' when price moved above prev x (1 + take_profit) or below
    prev x (1 - stop_loss), else 'HOLD'."""
    p = F.col(price) if isinstance(price, str) else price
    prev = F.col(prev_price) if isinstance(prev_price, str) else prev_price
    sell = (p > prev * F.lit(1.0 + take_profit)) | (p < prev * F.lit(1.0 - stop_loss))
    return F.when(sell, F.lit("SELL")).otherwise(F.lit("HOLD"))


POSITION_COLUMNS = (
    "model_version string, entry_time long, entry_price double, exit_time long, exit_price double, "
    "exit_reason string, profit double"
)


def held_positions(signals: DataFrame, take_profit: float = 0.05, stop_loss: float = 0.02) -> DataFrame:
    """Positions of one unit per model: bought at the first buy signal while
    flat, sold at the first later close above entry x (1 + take_profit) or
    below entry x (1 - stop_loss).  A position open at the end has no exit.

    Each sale decides where the next purchase may happen, so a day's trades
    depend on the position it starts with.  Every day is first reduced, on its
    own, to the position it ends with for any it may start with.  Only these
    short rows, one per day, are followed in order; then every day is walked
    on its own from the position it starts with.
    """
    names = [c.split()[0] for c in POSITION_COLUMNS.split(", ")]

    def sale(close: np.ndarray, start: int, price: float) -> int:
        """Where from ``start`` on a position bought at ``price`` is sold, or the day's length."""
        hit = (close[start:] > price * (1.0 + take_profit)) | (close[start:] < price * (1.0 - stop_loss))
        return start + int(hit.argmax()) if hit.any() else len(close)

    def outcomes(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("time_numeric")
        time, close, buys = day["time_numeric"].to_numpy(), day["close"].to_numpy(), np.flatnonzero(day["signal"])
        # A position from an earlier day can only be sold at a new high or low of the day.
        high, low = np.maximum.accumulate(close), np.minimum.accumulate(close)
        records = np.flatnonzero(np.concatenate([[True], (high[1:] > high[:-1]) | (low[1:] < low[:-1])]))
        sold = {}  # by place of the purchase
        times, prices = [], []
        for start in (0, *(records + 1)):
            held = None
            while (k := np.searchsorted(buys, start)) < len(buys):
                held = buys[k]
                if held not in sold:
                    sold[held] = sale(close, held + 1, close[held])
                if sold[held] == len(close):
                    break
                held, start = None, sold[held] + 1
            times.append(0 if held is None else time[held])
            prices.append(0.0 if held is None else close[held])
        found = [day["model_version"].iloc[0], day["day"].iloc[0], high[records], low[records], times, prices]
        return pd.DataFrame([found], columns=["model_version", "day", "highs", "lows", "times", "prices"])

    def starts(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        time, price, found = 0, 0.0, []
        for highs, lows, times, prices in zip(*(days[c] for c in ("highs", "lows", "times", "prices"))):
            found.append((time, price))
            k = 0
            if price:
                above = np.searchsorted(highs, price * (1.0 + take_profit), "right")
                below = np.searchsorted(-lows, -(price * (1.0 - stop_loss)), "right")
                k = min(above, below) + 1
            if k < len(times):
                time, price = times[k], prices[k]
        found = pd.DataFrame(found, columns=["held_time", "held_price"], index=days.index)
        return days[["model_version", "day"]].join(found).assign(last=days["day"] == days["day"].max())

    def walk(day: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("time_numeric")
        time, close, buys = day["time_numeric"].to_numpy(), day["close"].to_numpy(), np.flatnonzero(day["signal"])
        model, held_time, price, last = held[["model_version", "held_time", "held_price", "last"]].iloc[0]
        at, done = 0, []
        while True:
            if not price:
                k = np.searchsorted(buys, at)
                if k == len(buys):
                    break
                held_time, price, at = time[buys[k]], close[buys[k]], buys[k] + 1
            at = sale(close, at, price)
            if at == len(close):
                if last:
                    done.append((model, held_time, price, None, None, None, None))
                break
            reason = "take_profit" if close[at] > price * (1.0 + take_profit) else "stop_loss"
            done.append((model, held_time, price, time[at], close[at], reason, close[at] - price))
            price, at = 0.0, at + 1
        return pd.DataFrame(done, columns=names).astype({"exit_time": "Int64"})

    rows = signals.where("close > 0 and not isnan(close)").select(
        "model_version", floor_div("time_numeric", DAY_MS // 1000).alias("day"), "time_numeric", "close",
        F.coalesce("signal", F.lit(False)).alias("signal"),
    )
    keys = ["model_version", "day"]
    ends = rows.groupBy(*keys).applyInPandas(
        outcomes, "model_version string, day long, highs array<double>, lows array<double>, times array<long>, prices array<double>"
    )
    held = ends.groupBy("model_version").applyInPandas(
        starts, "model_version string, day long, held_time long, held_price double, last boolean"
    )
    return rows.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(walk, POSITION_COLUMNS)
