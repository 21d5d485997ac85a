"""Stateless candle-feed transforms shared by the streaming jobs and their
batch counterparts.

Every function here is a plain projection/filter, so it runs unchanged on
a streaming DataFrame (``readStream``) and on a batch read of the same feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.messages import decode_candle, is_closed_candle, is_json
from tickline.functions.numbers import intrabar_change, intrabar_range, parse_decimal
from tickline.functions.symbols import asset_code
from tickline.functions.times import epoch_ms_to_timestamp, epoch_seconds, iso_utc_text
from tickline.schemas import PAIR


def closed_bars(feed: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """One row per closed-bar message: msg_id, received_at, symbol,
    open_time and the bar's open/high/low/close/volume as doubles.

    Open-bar updates, acknowledgements and unparseable payloads give no
    row; repeats and revisions each give a row.
    """
    msg = feed.select("msg_id", "received_at", decode_candle("payload").alias("m"))
    bars = msg.where(is_closed_candle(F.col("m"))).select(
        "msg_id",
        "received_at",
        F.col("m.data.symbol").alias("symbol"),
        F.col("m.data.k.open_ms").alias("open_time"),
        parse_decimal("m.data.k.o").alias("open"),
        parse_decimal("m.data.k.h").alias("high"),
        parse_decimal("m.data.k.l").alias("low"),
        parse_decimal("m.data.k.c").alias("close"),
        parse_decimal("m.data.k.v").alias("volume"),
    )
    if symbols is not None:
        bars = bars.where(F.col("symbol").isin(list(symbols)))
    return bars


def bar_features(bars: DataFrame) -> DataFrame:
    """Long-form live feature rows of closed bars: asset code, bar times,
    close, volume, intrabar change and range."""
    return bars.select(
        "msg_id",
        "symbol",
        asset_code("symbol").alias("asset"),
        epoch_ms_to_timestamp("open_time").alias("timestamp"),
        iso_utc_text("open_time").alias("time_iso"),
        epoch_seconds("open_time").alias("time_numeric"),
        "close",
        "volume",
        intrabar_change("close", "low").alias("price_change"),
        intrabar_range("high", "low").alias("volatility"),
    )


def arrival_order() -> F.Column:
    """The order in which feed messages count as received."""
    return F.struct(F.col("received_at"), F.col("msg_id"))


def latest_bars(bars: DataFrame, keys: Sequence[str] = ("symbol", "open_time")) -> DataFrame:
    """Per key, the closed bar of the message received last (by
    received_at, then msg_id) -- the batch form of the last-write-wins
    stream upsert."""
    values = [c for c in bars.columns if c not in (*keys, "received_at", "msg_id")]
    picked = bars.groupBy(*keys).agg(
        F.max(F.struct("received_at", "msg_id", *values)).alias("_w")
    )
    return picked.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in ("received_at", "msg_id", *values)])


LIVE_COLUMNS = [
    "timestamp", "time_numeric",
    "BTC_close", "BTC_volume", "BTC_price_change", "BTC_volatility",
    "ETH_close", "ETH_volume", "ETH_price_change", "ETH_volatility",
]


def asset_state() -> F.Column:
    """The per-asset fields a live minute stores, with their arrival
    version first so that ``max`` keeps the latest message."""
    return F.struct(
        F.col("received_at"), F.col("msg_id"), F.col("close"), F.col("volume"),
        intrabar_change("close", "low").alias("price_change"),
        intrabar_range("high", "low").alias("volatility"),
    )


def live_updates(bars: DataFrame, assets: dict[str, str] = PAIR) -> DataFrame:
    """Closed pair bars as partial live-minute rows: the bar's asset column
    is filled, the other asset's is null."""
    symbol_to_asset = {v: k for k, v in assets.items()}
    pair = bars.where(F.col("symbol").isin(list(symbol_to_asset)))
    state = asset_state()
    cols = [
        F.when(F.col("symbol") == sym, state).alias(asset)
        for sym, asset in symbol_to_asset.items()
    ]
    return pair.select("open_time", *cols)


def live_rows_from_state(table: DataFrame) -> DataFrame:
    """The ten live columns from stored per-asset structs."""
    return table.select(
        epoch_ms_to_timestamp("open_time").alias("timestamp"),
        epoch_seconds("open_time").alias("time_numeric"),
        *[
            F.col(f"{a}.{f}").alias(f"{a}_{f}")
            for a in ("BTC", "ETH")
            for f in ("close", "volume", "price_change", "volatility")
        ],
    ).select(*LIVE_COLUMNS)


def live_rows(feed: DataFrame) -> DataFrame:
    """Batch form of the live minute table: per asset and minute the last
    received closed bar, one wide row per minute with a bar of either asset."""
    merged = live_updates(closed_bars(feed)).groupBy("open_time").agg(
        F.max("BTC").alias("BTC"), F.max("ETH").alias("ETH")
    )
    return live_rows_from_state(merged)


def validation_reason(feed: DataFrame) -> DataFrame:
    """Feed messages that are not usable candle messages, with the first
    failed test as reason: unparseable, not_candle, bad_number, bad_symbol."""
    msg = feed.withColumn("_m", decode_candle("payload"))
    k = F.col("_m.data.k")
    numbers = [k[f] for f in ("o", "c", "h", "l", "v")]
    bad_number = F.lit(False)
    for n in numbers:
        bad_number = bad_number | parse_decimal(n).isNull()
    expected_stream = F.concat(F.lower(F.col("_m.data.symbol")), F.lit("@kline_1m"))
    reason = (
        F.when(~is_json("payload"), F.lit("unparseable"))
        .when(k.isNull() | ~F.coalesce(F.col("_m.data.event") == "kline", F.lit(False)), F.lit("not_candle"))
        .when(bad_number, F.lit("bad_number"))
        .when(
            F.col("stream").isNull() | ~F.coalesce(F.col("stream") == expected_stream, F.lit(False)),
            F.lit("bad_symbol"),
        )
    )
    return msg.withColumn("reason", reason).drop("_m")
