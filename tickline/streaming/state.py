"""Pandas state function for ``applyInPandasWithState``.

``first_pair_bars`` (keyed by bar open time) keeps the first arriving closed
bar of each asset for one minute and emits the wide row as soon as both are
present.  Its state is dropped once the watermark passes the minute plus the
lateness bound, after which copies of that minute are ignored.

Input rows carry ``arrival_us`` (received_at in epoch microseconds) and
``msg_id``; (arrival_us, msg_id) orders the messages.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

# The state function runs in Python workers; ship this module's code with
# them so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MINUTE_MS = 60_000

BAR_INPUT = ["open_time", "asset", "arrival_us", "msg_id", "close", "volume", "high", "low"]

PAIR_ROW = T.StructType(
    [
        T.StructField("open_time", T.LongType()),
        T.StructField("BTC_close", T.DoubleType()),
        T.StructField("BTC_volume", T.DoubleType()),
        T.StructField("ETH_close", T.DoubleType()),
        T.StructField("ETH_volume", T.DoubleType()),
    ]
)

FIRST_PAIR_STATE = T.StructType(
    [
        T.StructField("bars", T.StringType()),
        T.StructField("emitted", T.BooleanType()),
    ]
)


def _rows(pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return pd.DataFrame(columns=BAR_INPUT)
    return pd.concat(frames, ignore_index=True)


def _num(v):
    return None if v is None or pd.isna(v) else float(v)


def first_pair_bars(lateness_ms: int):
    """State function emitting a minute's BTC/ETH row on first completion."""

    def fn(key, pdfs, state: GroupState):
        (open_time,) = key
        open_time = int(open_time)
        if state.hasTimedOut:
            state.remove()
            return
        watermark = state.getCurrentWatermarkMs()
        rows = _rows(pdfs)
        if state.exists:
            raw, emitted = state.get
            bars = json.loads(raw)
        else:
            if watermark > 0 and open_time < watermark:
                return
            bars, emitted = {}, False
        for asset, group in rows.groupby("asset"):
            first = group.sort_values(["arrival_us", "msg_id"]).iloc[0]
            candidate = [int(first.arrival_us), int(first.msg_id), _num(first.close), _num(first.volume)]
            held = bars.get(asset)
            if held is None or candidate[:2] < held[:2]:
                bars[asset] = candidate
        if not emitted and "BTC" in bars and "ETH" in bars:
            emitted = True
            b, e = bars["BTC"], bars["ETH"]
            yield pd.DataFrame(
                [[open_time, b[2], b[3], e[2], e[3]]], columns=[f.name for f in PAIR_ROW.fields]
            )
        state.update((json.dumps(bars), emitted))
        state.setTimeoutTimestamp(max(open_time + lateness_ms + MINUTE_MS, watermark + 1))

    return fn
