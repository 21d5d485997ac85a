"""Candle cleaning, pair alignment and the historical feature table.

Landed candles repeat: a bar still open at download time lands with
partial values and lands again, final, with a later ``landed_at``; some
batches land twice.  Clean bars keep, per ``(symbol, open_time)``, the row
with the greatest ``landed_at``.  This is one hash-partitioned aggregate with
map-side combine (no sort of the whole table and no row_number window).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickline.functions.numbers import pair_ratio, parse_decimal, safe_divide
from tickline.functions.times import epoch_ms_to_timestamp, epoch_seconds
from tickline.operators.sequence import DAY_MS, series_window
from tickline.schemas import PAIR

PRICE_COLUMNS = [
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_asset_volume",
    "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
]


def latest_landing(
    bars: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ("symbol", "open_time"),
    version: str = "landed_at",
) -> DataFrame:
    """One row per key: the landing with the greatest ``version``.

    Only ``keys`` and ``columns`` are read, so column pruning reaches the
    scan.  Rows equal in key and version are identical copies, so the pick
    is deterministic.
    """
    keys, columns = list(keys), list(columns)
    picked = bars.select(*keys, version, *columns).groupBy(*keys).agg(
        F.max(F.struct(version, *columns)).alias("_latest")
    )
    return picked.select(*keys, *[F.col("_latest")[c].alias(c) for c in columns])


def clean_bars(
    bars: DataFrame,
    measures: Sequence[str] = ("close",),
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicated candles: symbol, open_time, timestamp and the requested
    measures parsed from decimal text (bad text to null)."""
    if symbols is not None:
        bars = bars.where(F.col("symbol").isin(list(symbols)))
    latest = latest_landing(bars, list(measures))
    return latest.select(
        "symbol",
        "open_time",
        epoch_ms_to_timestamp("open_time").alias("timestamp"),
        *[parse_decimal(m).alias(m) for m in measures],
    )


def align_assets(
    bars: DataFrame,
    assets: Mapping[str, str] = PAIR,
    measures: Sequence[str] = ("close", "volume"),
) -> DataFrame:
    """Wide rows per ``open_time`` where every asset has a clean bar.

    Deduplication and alignment happen in one aggregate keyed by open time:
    each asset's latest landing is the max of ``struct(landed_at, ...)`` over
    its rows.  Columns: open_time, then ``<ASSET>_<measure>`` as doubles.
    """
    measures = list(measures)
    src = bars.where(F.col("symbol").isin(list(assets.values()))).select(
        "symbol", "open_time", "landed_at", *measures
    )
    per_asset = [
        F.max(F.when(F.col("symbol") == sym, F.struct("landed_at", *measures))).alias(asset)
        for asset, sym in assets.items()
    ]
    wide = src.groupBy("open_time").agg(*per_asset)
    for asset in assets:
        wide = wide.where(F.col(asset).isNotNull())
    return wide.select(
        "open_time",
        *[
            parse_decimal(F.col(asset)[m]).alias(f"{asset}_{m}")
            for asset in assets
            for m in measures
        ],
    )


def pair_rows(bars: DataFrame, assets: Mapping[str, str] = PAIR) -> DataFrame:
    """Aligned pair minutes with timestamp and time_numeric keys."""
    wide = align_assets(bars, assets)
    return wide.withColumn("timestamp", epoch_ms_to_timestamp("open_time")).withColumn(
        "time_numeric", epoch_seconds("open_time")
    )


def with_close_return(frame: DataFrame, close: str, out: str, w: WindowSpec) -> DataFrame:
    """Close-to-close return: close / previous close - 1 (null on the first
    row, on a null close or a zero previous close)."""
    frame = frame.withColumn("_prev", F.lag(close, 1).over(w))
    return frame.withColumn(out, safe_divide(F.col(close), F.col("_prev")) - F.lit(1.0)).drop(
        "_prev"
    )


def with_close_range(
    frame: DataFrame, close: str, out: str, w: WindowSpec, rows: int = 3
) -> DataFrame:
    """max - min of this and the previous ``rows - 1`` closes; null unless
    all of them exist and are non-null."""
    f = w.rowsBetween(-(rows - 1), 0)
    frame = (
        frame.withColumn("_n", F.count(close).over(f))
        .withColumn("_hi", F.max(close).over(f))
        .withColumn("_lo", F.min(close).over(f))
    )
    return frame.withColumn(out, F.when(F.col("_n") == rows, F.col("_hi") - F.col("_lo"))).drop(
        "_n", "_hi", "_lo"
    )


FEATURE_TABLE_COLUMNS = [
    "timestamp",
    "BTC_close",
    "BTC_volume",
    "ETH_close",
    "ETH_volume",
    "BTC_price_change",
    "ETH_price_change",
    "BTC_volatility",
    "ETH_volatility",
    "BTC_ETH_ratio",
    "time_numeric",
]


def historical_features(
    bars: DataFrame, assets: Mapping[str, str] = PAIR, bucket_ms: int = DAY_MS
) -> DataFrame:
    """The pair feature table: aligned closes and volumes, close-to-close
    returns, three-bar ranges, the first-over-second price ratio and the
    epoch-second key.  Rows with any null or NaN are dropped after the
    windows run, so N clean pair minutes give N - 2 rows."""
    return pair_features(pair_rows(bars, assets), assets, bucket_ms)


def pair_features(
    rows: DataFrame, assets: Mapping[str, str] = PAIR, bucket_ms: int = DAY_MS, keys: Sequence[str] = ()
) -> DataFrame:
    """``historical_features`` of minutes that are already aligned; each value
    of ``keys`` has a series of its own."""
    names = list(assets)

    def compute(frame: DataFrame, w: WindowSpec) -> DataFrame:
        for a in names:
            frame = with_close_return(frame, f"{a}_close", f"{a}_price_change", w)
            frame = with_close_range(frame, f"{a}_close", f"{a}_volatility", w)
        return frame

    feats = series_window(
        rows, keys=keys, order=["open_time"], time_col="open_time", width=bucket_ms,
        compute=compute, back=2,
    )
    feats = feats.withColumn(
        f"{names[0]}_{names[1]}_ratio", pair_ratio(f"{names[0]}_close", f"{names[1]}_close")
    )
    columns = [
        *keys,
        "timestamp",
        *[f"{a}_{m}" for a in names for m in ("close", "volume")],
        *[f"{a}_price_change" for a in names],
        *[f"{a}_volatility" for a in names],
        f"{names[0]}_{names[1]}_ratio",
        "time_numeric",
    ]
    return feats.select(*columns).na.drop()
