"""Candle jobs over landed one-minute bars (``kline_bars``).

Each public function takes a Spark session and the folder holding the
landed tables and returns a lazy DataFrame.  Bars are cleaned first (latest
landing per symbol and minute, decimal text to double); filters on symbol
and time are applied before the cleaning aggregate so they reach the
Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions.numbers import intrabar_change as change_expr
from tickline.functions.numbers import intrabar_range as range_expr
from tickline.functions.numbers import parse_decimal
from tickline.functions.times import (
    epoch_ms_to_timestamp,
    epoch_seconds as seconds_expr,
    floor_div,
    iso_utc_text,
    parse_iso_timestamp,
    utc_date,
)
from tickline.operators import bars as bar_ops
from tickline.operators import series
from tickline.operators.sequence import DAY_MS, HOUR_MS, series_window
from tickline.plans.oracle import clean_bars_sql, decimal_sql, ms_timestamp_sql
from tickline.session import fresh_path
from tickline.sources.landed import read_table
from tickline.sources.sinks import merge_into, read_partitions, write_partitions


def _ms(value: datetime) -> int:
    return int(value.replace(tzinfo=timezone.utc).timestamp() * 1000)


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kline_bars")


# -- scans -----------------------------------------------------------------

def scan_candles(
    bars: DataFrame, symbols: Sequence[str] | None = None, start_ms: int | None = None
) -> DataFrame:
    """Every landed candle row with its twelve fields typed (repeats and
    provisional landings kept); optional symbol and start filters."""
    if symbols is not None:
        bars = bars.where(F.col("symbol").isin(list(symbols)))
    if start_ms is not None:
        bars = bars.where(F.col("open_time") >= F.lit(start_ms))
    return bars.select(
        "symbol",
        epoch_ms_to_timestamp("open_time").alias("timestamp"),
        *[parse_decimal(c).alias(c) for c in ("open", "high", "low", "close", "volume")],
        "close_time",
        parse_decimal("quote_asset_volume").alias("quote_asset_volume"),
        "number_of_trades",
        parse_decimal("taker_buy_base_asset_volume").alias("taker_buy_base_asset_volume"),
        parse_decimal("taker_buy_quote_asset_volume").alias("taker_buy_quote_asset_volume"),
        "ignore",
        "landed_at",
    )


def candle_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed candles, typed."""
    return scan_candles(_bars(spark, tables_dir))


CANDLE_SCAN_SQL = f"""
SELECT symbol, {ms_timestamp_sql("open_time")} AS timestamp,
  {decimal_sql("open")} AS open, {decimal_sql("high")} AS high, {decimal_sql("low")} AS low,
  {decimal_sql("close")} AS close, {decimal_sql("volume")} AS volume, close_time,
  {decimal_sql("quote_asset_volume")} AS quote_asset_volume, number_of_trades,
  {decimal_sql("taker_buy_base_asset_volume")} AS taker_buy_base_asset_volume,
  {decimal_sql("taker_buy_quote_asset_volume")} AS taker_buy_quote_asset_volume,
  ignore, landed_at
FROM kline_bars
"""


# -- ingest ------------------------------------------------------------------

CANDLE_TABLE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("close_time", T.LongType()),
        T.StructField("quote_asset_volume", T.DoubleType()),
        T.StructField("number_of_trades", T.LongType()),
        T.StructField("taker_buy_base_asset_volume", T.DoubleType()),
        T.StructField("taker_buy_quote_asset_volume", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

# What the stored table keeps besides, to merge later downloads and to report on it.
STORED_CANDLES = T.StructType(
    [
        *CANDLE_TABLE.fields[:-1], T.StructField("landed_at", T.TimestampType()),
        T.StructField("bad_price", T.BooleanType()), CANDLE_TABLE.fields[-1],
    ]
)

CANDLE_SUMMARY = T.StructType(
    [
        T.StructField("bars", T.LongType()),
        T.StructField("bars_with_bad_price", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)

_PRICES = ["open", "high", "low", "close", "volume"]


def candle_table(bars: DataFrame) -> DataFrame:
    """Typed candles with their UTC date, when they landed and whether a
    price text did not parse; the unused ``ignore`` field is not read."""
    return bars.select(
        "symbol",
        epoch_ms_to_timestamp("open_time").alias("timestamp"),
        *[parse_decimal(c).alias(c) for c in _PRICES],
        "close_time",
        parse_decimal("quote_asset_volume").alias("quote_asset_volume"),
        "number_of_trades",
        parse_decimal("taker_buy_base_asset_volume").alias("taker_buy_base_asset_volume"),
        parse_decimal("taker_buy_quote_asset_volume").alias("taker_buy_quote_asset_volume"),
        utc_date("open_time").alias("date"),
        "landed_at",
        reduce(or_, [F.col(c).isNotNull() & parse_decimal(c).isNull() for c in _PRICES]).alias("bad_price"),
    )


def ingest_candles(
    spark: SparkSession, bars: DataFrame, table_path: str, typed: DataFrame | None = None, dates: list[date] | None = None
) -> DataFrame:
    """Merges bars into the candle table partitioned by date: of each symbol
    and minute the latest landing stays, in this download or an earlier one.
    Returns a validation summary per date, written next to the table: bars,
    and bars whose landed price text did not parse.

    A caller that has written the bars' ``candle_table`` already passes it as
    ``typed``, with all ``dates`` in it, so that the texts are parsed once."""
    values = [f.name for f in STORED_CANDLES.fields if f.name not in ("symbol", "timestamp", "date")]
    latest = F.max(F.struct("landed_at", *[c for c in values if c != "landed_at"]))
    dates = merge_into(
        spark, candle_table(bars) if typed is None else typed, table_path, keys=["symbol", "timestamp"], partition_col="date",
        merge=[latest[c].alias(c) for c in values], schema=STORED_CANDLES, dates=dates,
    )
    merged = read_partitions(spark, table_path, STORED_CANDLES).where(F.col("date").isin(dates))
    summary = merged.groupBy("date").agg(
        F.count(F.lit(1)).alias("bars"), F.count_if("bad_price").alias("bars_with_bad_price")
    )
    write_partitions(summary, f"{table_path}_validation", ["date"])
    return read_partitions(spark, f"{table_path}_validation", CANDLE_SUMMARY)


def candle_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the candles into a fresh date-partitioned table and reads it back."""
    path = fresh_path(spark, "candles")
    ingest_candles(spark, _bars(spark, tables_dir), path)
    return read_partitions(spark, path, CANDLE_TABLE)


CANDLE_INGEST_SQL = f"""
WITH c AS ({clean_bars_sql(["open", "high", "low", "close", "volume",
                            "quote_asset_volume",
                            "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume"],
                           raw=["close_time", "number_of_trades"])})
SELECT symbol, timestamp, open, high, low, close, volume,
  close_time, quote_asset_volume, number_of_trades,
  taker_buy_base_asset_volume, taker_buy_quote_asset_volume, CAST(timestamp AS DATE) AS date
FROM c
"""


# -- clean-bar projections ---------------------------------------------------

LATEST_BEFORE = datetime(2026, 3, 1, 1, 0, 0)


def latest_bars_before(bars: DataFrame, before_ms: int, k: int = 3) -> DataFrame:
    """Per symbol, the k clean bars with the greatest open time strictly
    before ``before_ms``; rank 1 is the newest.

    Landings of one bar share its rank, so the limit runs before the first
    shuffle and only the few bars left are cleaned."""
    newest = Window.partitionBy("symbol").orderBy(F.col("open_time").desc())
    earlier = bars.where(F.col("open_time") < F.lit(before_ms)).select("symbol", "open_time", "landed_at", "close")
    kept = earlier.withColumn("rank", F.dense_rank().over(newest)).where(F.col("rank") <= k)
    return bar_ops.latest_landing(kept, ["close", "rank"]).select(
        "symbol", epoch_ms_to_timestamp("open_time").alias("timestamp"), parse_decimal("close").alias("close"),
        F.col("rank").cast("int"),
    )


def latest_n_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three latest clean candles per symbol before 2026-03-01 01:00 UTC."""
    return latest_bars_before(_bars(spark, tables_dir), _ms(LATEST_BEFORE), 3)


LATEST_N_BEFORE_SQL = f"""
WITH c AS ({clean_bars_sql(["close"])})
SELECT symbol, timestamp, close, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) AS rank
  FROM c WHERE open_time < {_ms(LATEST_BEFORE)}
) WHERE rank <= 3
"""

RANGE_START = datetime(2026, 3, 1, 0, 30, 0)
RANGE_END = datetime(2026, 3, 1, 1, 30, 0)


def bars_in_range(bars: DataFrame, start_ms: int | None, end_ms: int | None) -> DataFrame:
    """Clean bars with start <= open time < end (either bound optional)."""
    if start_ms is not None:
        bars = bars.where(F.col("open_time") >= F.lit(start_ms))
    if end_ms is not None:
        bars = bars.where(F.col("open_time") < F.lit(end_ms))
    return bar_ops.clean_bars(bars, ["close"]).select("symbol", "timestamp", "close")


def time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean candles opened in [2026-03-01 00:30, 01:30) UTC."""
    return bars_in_range(_bars(spark, tables_dir), _ms(RANGE_START), _ms(RANGE_END))


TIME_RANGE_SQL = f"""
WITH c AS ({clean_bars_sql(["close"])})
SELECT symbol, timestamp, close FROM c
WHERE open_time >= {_ms(RANGE_START)} AND open_time < {_ms(RANGE_END)}
"""


def intrabar_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(close - low) / low for every clean candle."""
    clean = bar_ops.clean_bars(_bars(spark, tables_dir), ["close", "low"])
    return clean.select(
        "symbol", "timestamp", "close", "low", change_expr("close", "low").alias("price_change")
    )


INTRABAR_CHANGE_SQL = f"""
WITH c AS ({clean_bars_sql(["close", "low"])})
SELECT symbol, timestamp, close, low,
  CASE WHEN low <> 0 THEN (close - low) / low END AS price_change FROM c
"""


def intrabar_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """high - low for every clean candle."""
    clean = bar_ops.clean_bars(_bars(spark, tables_dir), ["high", "low"])
    return clean.select(
        "symbol", "timestamp", "high", "low", range_expr("high", "low").alias("volatility")
    )


INTRABAR_RANGE_SQL = f"""
WITH c AS ({clean_bars_sql(["high", "low"])})
SELECT symbol, timestamp, high, low, high - low AS volatility FROM c
"""


def asset_measures(bars: DataFrame, symbol: str) -> DataFrame:
    """One symbol's clean bars as timestamp, <ASSET>_close, <ASSET>_volume."""
    clean = bar_ops.clean_bars(bars, ["close", "volume"], symbols=[symbol])
    code = symbol[:3].upper()
    return clean.select(
        "timestamp", F.col("close").alias(f"{code}_close"), F.col("volume").alias(f"{code}_volume")
    )


def asset_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BTCUSDT clean bars with BTC-prefixed measures."""
    return asset_measures(_bars(spark, tables_dir), "BTCUSDT")


ASSET_COLUMNS_SQL = f"""
WITH c AS ({clean_bars_sql(["close", "volume"], ["BTCUSDT"])})
SELECT timestamp, close AS BTC_close, volume AS BTC_volume FROM c
"""


# -- time keys -----------------------------------------------------------------

def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO text of every distinct bar open parsed back to a timestamp, plus
    one unreadable stand-in that must give null."""
    opens = _bars(spark, tables_dir).select("open_time").distinct()
    text = opens.select("open_time", iso_utc_text("open_time").alias("time_text"))
    unreadable = spark.createDataFrame([(-1, "not a time")], "open_time bigint, time_text string")
    return text.unionByName(unreadable).withColumn(
        "timestamp", parse_iso_timestamp("time_text")
    )


PARSE_TIMESTAMP_SQL = f"""
SELECT open_time, strftime({ms_timestamp_sql("open_time")}, '%Y-%m-%dT%H:%M:%S+00:00') AS time_text,
  {ms_timestamp_sql("open_time")} AS timestamp
FROM (SELECT DISTINCT open_time FROM kline_bars)
UNION ALL SELECT -1, 'not a time', NULL
"""


def epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """time_numeric (floored epoch seconds) of every distinct symbol-minute."""
    keys = _bars(spark, tables_dir).select("symbol", "open_time").distinct()
    return keys.select(
        "symbol",
        "open_time",
        epoch_ms_to_timestamp("open_time").alias("timestamp"),
        seconds_expr("open_time").alias("time_numeric"),
    )


EPOCH_SECONDS_SQL = f"""
SELECT symbol, open_time, {ms_timestamp_sql("open_time")} AS timestamp,
  CAST(floor(open_time / 1000) AS BIGINT) AS time_numeric
FROM (SELECT DISTINCT symbol, open_time FROM kline_bars)
"""


def iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'yyyy-MM-ddTHH:mm:ss+00:00' text of every distinct bar open."""
    opens = _bars(spark, tables_dir).select("open_time").distinct()
    return opens.select("open_time", iso_utc_text("open_time").alias("time_iso"))


ISO_TIMESTAMP_SQL = f"""
SELECT open_time, strftime({ms_timestamp_sql("open_time")}, '%Y-%m-%dT%H:%M:%S+00:00') AS time_iso
FROM (SELECT DISTINCT open_time FROM kline_bars)
"""


# -- per-symbol series ---------------------------------------------------------

def _clean_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_ops.clean_bars(_bars(spark, tables_dir), ["close"])


def pct_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close return per symbol and bar."""
    return series.symbol_returns(_clean_closes(spark, tables_dir)).select(
        "symbol", "timestamp", "close", "price_change"
    )


_SYMBOL_WINDOW = "WINDOW o AS (PARTITION BY symbol ORDER BY open_time)"

PCT_CHANGE_SQL = f"""
WITH c AS ({clean_bars_sql(["close"])})
SELECT symbol, timestamp, close,
  CASE WHEN lag(close) OVER o <> 0 THEN close / lag(close) OVER o - 1 END AS price_change
FROM c {_SYMBOL_WINDOW}
"""


def rolling_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-bar close range per symbol and bar."""
    return series.symbol_ranges(_clean_closes(spark, tables_dir)).select(
        "symbol", "timestamp", "close", "volatility"
    )


ROLLING_RANGE_SQL = f"""
WITH c AS ({clean_bars_sql(["close"])})
SELECT symbol, timestamp, close,
  CASE WHEN count(close) OVER r = 3 THEN max(close) OVER r - min(close) OVER r END AS volatility
FROM c WINDOW r AS (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One- and three-bar close lags per symbol."""
    return series.symbol_lags(_clean_closes(spark, tables_dir)).select(
        "symbol", "timestamp", "close", "lag_1", "lag_3"
    )


LAG_FEATURES_SQL = f"""
WITH c AS ({clean_bars_sql(["close"])})
SELECT symbol, timestamp, close, lag(close, 1) OVER o AS lag_1, lag(close, 3) OVER o AS lag_3
FROM c {_SYMBOL_WINDOW}
"""


def price_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First difference of closes per symbol."""
    return series.symbol_diffs(_clean_closes(spark, tables_dir)).select(
        "symbol", "timestamp", "close", "diff"
    )


PRICE_DIFF_SQL = f"""
WITH c AS ({clean_bars_sql(["close"])})
SELECT symbol, timestamp, close, close - lag(close) OVER o + 0.0 AS diff
FROM c {_SYMBOL_WINDOW}
"""


# -- gaps ------------------------------------------------------------------------

MINUTE_MS = 60_000


def missing_minutes(bars: DataFrame) -> DataFrame:
    """Per symbol the unbroken runs of minutes without a final, priced bar,
    between its first and its last landed bar.

    A bar counts if its latest landing came after the bar had closed, with a
    close above 0.  A run is what lies between two neighbouring bars that
    count, so no minute grid is built; a marker before each symbol's first
    minute and one after its last close the runs at either end.
    """
    bars = bars.where(F.col("symbol").isNotNull() & F.col("open_time").isNotNull())
    minute = floor_div("open_time", MINUTE_MS)
    latest = bar_ops.latest_landing(bars.withColumn("landed", F.unix_micros("landed_at")), ["landed", "close_time", "close"])
    final = (F.col("landed") > F.col("close_time") * 1000) & (parse_decimal("close") > 0)
    ends = bars.groupBy("symbol").agg(F.min(minute).alias("first"), F.max(minute).alias("last")).select(
        "symbol", F.explode(F.array(F.col("first") - 1, F.col("last") + 1)).alias("minute")
    )
    covered = latest.where(final).select("symbol", minute.alias("minute"), "open_time").unionByName(
        ends.withColumn("open_time", F.col("minute") * MINUTE_MS)
    )
    stepped = series_window(
        covered, keys=["symbol"], order=["minute", "open_time"], time_col="minute", width=24 * 60,
        compute=lambda f, w: f.withColumn("minutes", F.col("minute") - F.lag("minute", 1).over(w) - 1), back=1,
    )
    return stepped.where(F.col("minutes") > 0).select(
        "symbol",
        epoch_ms_to_timestamp((F.col("minute") - F.col("minutes")) * MINUTE_MS).alias("start_time"),
        epoch_ms_to_timestamp((F.col("minute") - 1) * MINUTE_MS).alias("end_time"),
        "minutes",
    )


def candle_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of each symbol's history that must be downloaded again."""
    return missing_minutes(_bars(spark, tables_dir))


CANDLE_BACKFILL_SQL = f"""
WITH latest AS (
  SELECT symbol, open_time // {MINUTE_MS} AS minute, close_time, landed_at, {decimal_sql("close")} AS close FROM kline_bars
  QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY landed_at DESC) = 1
),
grid AS (SELECT symbol, unnest(range(min(minute), max(minute) + 1)) AS minute FROM latest GROUP BY symbol),
missing AS (
  SELECT symbol, minute, minute - row_number() OVER (PARTITION BY symbol ORDER BY minute) AS run
  FROM grid ANTI JOIN (SELECT symbol, minute FROM latest WHERE close > 0 AND epoch_us(landed_at) > close_time * 1000) USING (symbol, minute)
)
SELECT symbol, {ms_timestamp_sql(f"min(minute) * {MINUTE_MS}")} AS start_time,
  {ms_timestamp_sql(f"max(minute) * {MINUTE_MS}")} AS end_time, count(*) AS minutes
FROM missing GROUP BY symbol, run
"""


# -- longer bars -------------------------------------------------------------------

_TOTALS = ["volume", "quote_asset_volume", "number_of_trades", "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume"]


def longer_candles(candles: DataFrame, interval: str, width_ms: int) -> DataFrame:
    """Candles of ``width_ms``, named ``interval``, from shorter ones with
    ``symbol``, ``start`` (epoch ms), prices, totals and ``minutes``.  Hourly
    candles rolled up to days are the daily ones."""
    start = F.col("start") - F.pmod("start", F.lit(width_ms))
    return candles.groupBy("symbol", start.alias("start")).agg(
        F.min(F.struct("start", "open"))["open"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max(F.struct("start", "close"))["close"].alias("close"), *[F.sum(c).alias(c) for c in _TOTALS], F.sum("minutes").alias("minutes"),
    ).withColumn("interval", F.lit(interval)).withColumn("close_time", F.col("start") + width_ms - 1)


def roll_up(bars: DataFrame) -> DataFrame:
    """Hourly and daily candles of landed one-minute bars.  Minutes without
    four prices above 0 are left out, other missing values count as 0."""
    latest = bar_ops.latest_landing(bars, [*bar_ops.PRICE_COLUMNS, "number_of_trades"])
    typed = latest.select("symbol", F.col("open_time").alias("start"), *[parse_decimal(c).alias(c) for c in bar_ops.PRICE_COLUMNS], "number_of_trades")
    priced = typed.where(" and ".join(f"{c} > 0" for c in ("open", "high", "low", "close")))
    minutes = priced.withColumns({c: F.coalesce(c, F.lit(0)) for c in _TOTALS}).withColumn("minutes", F.lit(1).cast("long"))
    hours = longer_candles(minutes, "1h", HOUR_MS)
    return hours.unionByName(longer_candles(hours, "1d", DAY_MS)).select(
        "symbol", "interval", epoch_ms_to_timestamp("start").alias("timestamp"), "open", "high", "low", "close", "volume", "close_time",
        "quote_asset_volume", "number_of_trades", "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume", "minutes",
    )


def candle_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly and daily candles of every symbol, for jobs on longer bars."""
    return roll_up(_bars(spark, tables_dir))


_PERIOD_SQL = " UNION ALL ".join(
    f"""
SELECT symbol, '{name}' AS interval, {ms_timestamp_sql(f"open_time // {width} * {width}")} AS timestamp,
  first(open ORDER BY open_time) AS open, max(high) AS high, min(low) AS low, last(close ORDER BY open_time) AS close,
  sum(coalesce(volume, 0)) AS volume, open_time // {width} * {width} + {width - 1} AS close_time,
  sum(coalesce(quote_asset_volume, 0)) AS quote_asset_volume, CAST(sum(coalesce(number_of_trades, 0)) AS BIGINT) AS number_of_trades,
  sum(coalesce(taker_buy_base_asset_volume, 0)) AS taker_buy_base_asset_volume,
  sum(coalesce(taker_buy_quote_asset_volume, 0)) AS taker_buy_quote_asset_volume, count(*) AS minutes
FROM c WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 GROUP BY symbol, open_time // {width}
"""
    for name, width in (("1h", HOUR_MS), ("1d", DAY_MS))
)
CANDLE_ROLLUP_SQL = f"WITH c AS ({clean_bars_sql(bar_ops.PRICE_COLUMNS, raw=['number_of_trades'])}) {_PERIOD_SQL}"
