"""Structured Streaming jobs over the landed candle and trade feeds.

Every job is a checkpointed query: a restart resumes from the committed
offsets, file sinks commit each micro-batch exactly once, and the keyed
upserts (``foreachBatch`` + :func:`tickline.sources.sinks.merge_into`) use
latest-version-wins merges, so a replayed micro-batch changes nothing.

By default a job processes everything landed so far (in as many
micro-batches as the source options ask for) and stops: a bounded replay or
a scheduled incremental run.  With ``every``, an interval such as
``"10 seconds"``, it returns at once and keeps running.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickline.functions.messages import decode_trade, is_trade
from tickline.functions.numbers import parse_decimal
from tickline.functions.symbols import asset_code
from tickline.functions.times import epoch_ms_to_timestamp, epoch_seconds, iso_utc_millis_text, utc_date
from tickline.schemas import PAIR
from tickline.session import scratch_copy
from tickline.sources.landed import stream_table
from tickline.sources.sinks import merge_into, read_partitions
from tickline.streaming import feed as feed_ops
from tickline.streaming.state import (
    FIRST_PAIR_STATE,
    PAIR_ROW,
    first_pair_bars,
)

# A bar exactly ten minutes behind the newest is not late yet; rows at the
# watermark itself would be dropped.
LATENESS = "10 minutes 1 millisecond"
LATENESS_MS = 10 * 60_000


def _start(writer: DataStreamWriter, every: str | None, path: str | None = None) -> StreamingQuery:
    if every:
        return writer.trigger(processingTime=every).start(path)
    query = writer.trigger(availableNow=True).start(path)
    query.awaitTermination()
    return query


def run_for(query: StreamingQuery, seconds: float) -> None:
    """Lets a continuous query run for a set time and stops it between two
    micro-batches, so that the next run starts where this one ended."""
    if not query.awaitTermination(seconds):
        while query.isActive and query.status["isTriggerActive"]:
            time.sleep(0.05)
        query.stop()


def _file_sink(df: DataFrame, fmt: str, path: str, checkpoint: str, partition_by=(), every: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, every, path)


def _batch_sink(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, every: str | None = None) -> StreamingQuery:
    return _start(df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint), every)


def _candle_stream(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, tables_dir, "kline_feed", max_files)


# -- stateless -------------------------------------------------------------------

def stream_closed_bars(
    spark: SparkSession, tables_dir: str, out: str, checkpoint: str,
    symbols=None, max_files: int | None = None, every: str | None = None,
) -> StreamingQuery:
    """Closed-bar messages, one row each, appended to a Parquet table."""
    bars = feed_ops.closed_bars(_candle_stream(spark, tables_dir, max_files), symbols)
    return _file_sink(bars, "parquet", out, checkpoint, every=every)


def stream_bar_features(
    spark: SparkSession, tables_dir: str, out: str, checkpoint: str, max_files: int | None = None, every: str | None = None
) -> StreamingQuery:
    """Long-form live feature rows of every closed bar, appended to Parquet."""
    rows = feed_ops.bar_features(feed_ops.closed_bars(_candle_stream(spark, tables_dir, max_files)))
    return _file_sink(rows, "parquet", out, checkpoint, every=every)


def stream_trade_ticks(
    spark: SparkSession, tables_dir: str, out: str, checkpoint: str, max_files: int | None = None, every: str | None = None
) -> StreamingQuery:
    """Trade ticks (msg_id, trade_id, ISO time text, price) written as JSON
    Lines, one folder per symbol."""
    feed = stream_table(spark, tables_dir, "trade_feed", max_files)
    msg = feed.select("msg_id", decode_trade("payload").alias("m"))
    ticks = msg.where(is_trade(F.col("m"))).select(
        "msg_id",
        F.col("m.symbol").alias("symbol"),
        F.col("m.trade_id").alias("trade_id"),
        iso_utc_millis_text("m.trade_ms").alias("time"),
        parse_decimal("m.price").alias("price"),
    )
    return _file_sink(ticks, "json", out, checkpoint, partition_by=["symbol"], every=every)


TICK_FILES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("trade_id", T.LongType()),
        T.StructField("time", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("symbol", T.StringType()),
    ]
)


def read_trade_ticks(spark: SparkSession, path: str) -> DataFrame:
    ticks = spark.read.schema(TICK_FILES).json(path)
    return ticks.select(
        "msg_id", "symbol", "trade_id",
        F.try_to_timestamp("time", F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")).alias("time"),
        "price",
    )


# -- keyed upserts -------------------------------------------------------------------

LATE_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("open_time", T.LongType()),
        T.StructField(
            "latest",
            T.StructType(
                [
                    T.StructField("received_at", T.TimestampType()),
                    T.StructField("msg_id", T.LongType()),
                    T.StructField("close", T.DoubleType()),
                    T.StructField("high", T.DoubleType()),
                    T.StructField("low", T.DoubleType()),
                    T.StructField("volume", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("date", T.DateType()),
    ]
)


def _late_bar_updates(bars: DataFrame) -> DataFrame:
    return bars.select(
        "symbol",
        "open_time",
        F.struct("received_at", "msg_id", "close", "high", "low", "volume").alias("latest"),
        utc_date("open_time").alias("date"),
    )


def upsert_late_bars(spark: SparkSession, bars: DataFrame, path: str) -> None:
    """Merges closed bars into the (symbol, minute) table: the message
    received last wins, however late."""
    merge_into(
        spark, _late_bar_updates(bars), path, keys=["symbol", "open_time"], partition_col="date",
        merge=[F.max("latest").alias("latest")], schema=LATE_BARS,
    )


def stream_late_bars(
    spark: SparkSession, tables_dir: str, path: str, checkpoint: str, max_files: int | None = None, every: str | None = None
) -> StreamingQuery:
    """Every closed bar of every symbol upserted by (symbol, minute)."""
    bars = feed_ops.closed_bars(_candle_stream(spark, tables_dir, max_files))
    return _batch_sink(bars, lambda df, _id: upsert_late_bars(spark, df, path), checkpoint, every=every)


def read_late_bars(spark: SparkSession, path: str) -> DataFrame:
    """The stored bars with their derived live features."""
    from tickline.functions.numbers import intrabar_change, intrabar_range

    t = read_partitions(spark, path, LATE_BARS)
    return t.select(
        "symbol",
        asset_code("symbol").alias("asset"),
        epoch_seconds("open_time").alias("time_numeric"),
        epoch_ms_to_timestamp("open_time").alias("timestamp"),
        F.col("latest.close").alias("close"),
        F.col("latest.high").alias("high"),
        F.col("latest.low").alias("low"),
        F.col("latest.volume").alias("volume"),
        intrabar_change("latest.close", "latest.low").alias("price_change"),
        intrabar_range("latest.high", "latest.low").alias("volatility"),
        F.col("latest.msg_id").alias("msg_id"),
    )


_ASSET_STRUCT = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("msg_id", T.LongType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("price_change", T.DoubleType()),
        T.StructField("volatility", T.DoubleType()),
    ]
)

SCORE_STRUCT = T.StructType(
    [
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("BTC_close_prediction", T.DoubleType()),
        T.StructField("BTC_ETH_ratio", T.DoubleType()),
        T.StructField("BTC_buy_sell_signal", T.BooleanType()),
        T.StructField("unscored_because", T.StringType()),
    ]
)

LIVE_TABLE = T.StructType(
    [
        T.StructField("open_time", T.LongType()),
        T.StructField("BTC", _ASSET_STRUCT),
        T.StructField("ETH", _ASSET_STRUCT),
        T.StructField("score", SCORE_STRUCT),
        T.StructField("date", T.DateType()),
    ]
)

def _live_merge() -> list:
    return [F.max("BTC").alias("BTC"), F.max("ETH").alias("ETH"), F.max("score").alias("score")]


def upsert_live(spark: SparkSession, updates: DataFrame, path: str) -> None:
    """Merges partial live-minute rows: per asset the latest message wins,
    fields an update leaves null keep their stored value."""
    rows = updates.withColumn("date", utc_date("open_time"))
    for name in ("BTC", "ETH", "score"):
        if name not in rows.columns:
            field = next(f for f in LIVE_TABLE.fields if f.name == name)
            rows = rows.withColumn(name, F.lit(None).cast(field.dataType))
    merge_into(
        spark, rows, path, keys=["open_time"], partition_col="date",
        merge=_live_merge(), schema=LIVE_TABLE,
    )


def stream_live_table(
    spark: SparkSession, tables_dir: str, path: str, checkpoint: str,
    assets: dict[str, str] = PAIR, max_files: int | None = None, every: str | None = None,
    then: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Closed pair bars upserted into the live minute table.  After each
    micro-batch ``then`` gets the ``open_time`` and ``date`` of the minutes it touched."""
    bars = feed_ops.closed_bars(_candle_stream(spark, tables_dir, max_files), list(assets.values()))

    def store(batch: DataFrame, _id: int) -> None:
        with scratch_copy(batch, "live-updates") as updates:
            upsert_live(spark, updates, path)
            if then:
                then(updates.select("open_time", utc_date("open_time").alias("date")).distinct())

    return _batch_sink(feed_ops.live_updates(bars, assets), store, checkpoint, every=every)


def read_live(spark: SparkSession, path: str) -> DataFrame:
    return read_partitions(spark, path, LIVE_TABLE)


# -- stateful pair stream ------------------------------------------------------------

def _pair_bars(spark: SparkSession, tables_dir: str, max_files: int | None, assets=PAIR) -> DataFrame:
    symbol_to_asset = {v: k for k, v in assets.items()}
    bars = feed_ops.closed_bars(_candle_stream(spark, tables_dir, max_files), list(symbol_to_asset))
    asset = F.lit(None).cast("string")
    for sym, code in symbol_to_asset.items():
        asset = F.when(F.col("symbol") == sym, F.lit(code)).otherwise(asset)
    return bars.select(
        "open_time",
        asset.alias("asset"),
        F.unix_micros("received_at").alias("arrival_us"),
        "msg_id", "close", "volume", "high", "low",
        epoch_ms_to_timestamp("open_time").alias("event_time"),
    ).withWatermark("event_time", LATENESS)


def stream_first_pairs(
    spark: SparkSession, tables_dir: str, out: str, checkpoint: str, max_files: int | None = None, every: str | None = None
) -> StreamingQuery:
    """BTC/ETH minutes joined as they arrive; the first copy of each bar counts."""
    bars = _pair_bars(spark, tables_dir, max_files)
    pairs = bars.groupBy("open_time").applyInPandasWithState(
        first_pair_bars(LATENESS_MS), PAIR_ROW, FIRST_PAIR_STATE, "append", "EventTimeTimeout"
    )
    rows = pairs.select(
        epoch_seconds("open_time").alias("time_numeric"),
        epoch_ms_to_timestamp("open_time").alias("timestamp"),
        "BTC_close", "BTC_volume", "ETH_close", "ETH_volume",
    )
    return _file_sink(rows, "parquet", out, checkpoint, every=every)
