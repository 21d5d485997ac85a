"""Trade jobs over landed trades (``trade_history``) and the trade feed.

Each public function takes a Spark session and the folder holding the
landed tables and returns a lazy DataFrame.  Repeated trade rows are
identical, so distinct trades are one aggregate keyed by trade_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions.messages import decode_trade, is_trade
from tickline.functions.numbers import parse_decimal
from tickline.functions.symbols import asset_code as code_expr
from tickline.functions.times import epoch_ms_to_timestamp as ms_to_ts
from tickline.functions.times import floor_div, iso_utc_millis_text, utc_date
from tickline.operators.signals import direction_labels, exit_signal as exit_expr
from tickline.plans.oracle import decimal_sql, ms_timestamp_sql
from tickline.session import fresh_path
from tickline.sources.landed import read_table
from tickline.sources.sinks import export_json, merge_into, read_partitions, write_partitions


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_history")


def distinct_trades(trades: DataFrame) -> DataFrame:
    """One row per trade_id (repeated rows are identical copies)."""
    return trades.dropDuplicates(["trade_id"])


def typed_trades(trades: DataFrame) -> DataFrame:
    """Distinct trades with decimal text parsed and the time as a timestamp."""
    return typed(distinct_trades(trades))


def typed(trades: DataFrame) -> DataFrame:
    """Landed trades with decimal text parsed and the time as a timestamp."""
    return trades.select(
        "trade_id",
        "symbol",
        parse_decimal("price").alias("price"),
        parse_decimal("qty").alias("qty"),
        parse_decimal("quote_qty").alias("quote_qty"),
        ms_to_ts("trade_time").alias("time"),
        "is_buyer_maker",
        "is_best_match",
        "trade_time",
    )


_DISTINCT_TRADES_SQL = "SELECT DISTINCT * FROM trade_history"


# -- scans -------------------------------------------------------------------

def latest_trades(trades: DataFrame, n: int = 1000) -> DataFrame:
    """Per symbol, the ``n`` latest distinct trades by (trade_time, trade_id).

    The per-symbol limit runs before the first shuffle (partial window group
    limit): copies of a trade share its rank and are removed from the few
    rows that are left.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("trade_time").desc(), F.col("trade_id").desc())
    ranked = typed(trades).withColumn("rank", F.dense_rank().over(w))
    return ranked.where(F.col("rank") <= n).dropDuplicates(["trade_id"]).select(
        "trade_id", "symbol", "price", "qty", "quote_qty", "time", "is_buyer_maker",
        "is_best_match", F.col("rank").cast("int"),
    )


def trade_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest 1,000 trades of every symbol."""
    return latest_trades(_trades(spark, tables_dir), 1000)


TRADE_SCAN_SQL = f"""
SELECT trade_id, symbol, {decimal_sql("price")} AS price, {decimal_sql("qty")} AS qty,
  {decimal_sql("quote_qty")} AS quote_qty, {ms_timestamp_sql("trade_time")} AS time,
  is_buyer_maker, is_best_match, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_time DESC, trade_id DESC) AS rank
      FROM ({_DISTINCT_TRADES_SQL}))
WHERE rank <= 1000
"""


# -- ingest ------------------------------------------------------------------

TRADE_TABLE = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("quote_qty", T.DoubleType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("is_buyer_maker", T.BooleanType()),
        T.StructField("is_best_match", T.BooleanType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)

TRADE_COLUMNS = [
    "trade_id", "symbol", "price", "qty", "quote_qty", "time", "is_buyer_maker",
    "is_best_match", "date",
]


def ingest_trades(
    spark: SparkSession, trades: DataFrame, table_path: str, quarantine_path: str
) -> None:
    """Merges typed trades into the table partitioned by symbol and UTC date,
    one row per trade id however often it was downloaded, and the trades with a null or
    non-positive price, with the same columns, to a quarantine table read
    from the written one (the price filter is pushed to its scan)."""
    values = [f.name for f in TRADE_TABLE.fields if f.name not in ("trade_id", "symbol", "date")]
    dates = merge_into(
        spark, typed(trades).withColumn("date", utc_date("trade_time")), table_path,
        keys=["trade_id"], also_by=["symbol"], partition_col="date",
        merge=[F.max(F.struct(*values))[c].alias(c) for c in values], schema=TRADE_TABLE,
    )
    written = read_partitions(spark, table_path, TRADE_TABLE).where(F.col("date").isin(dates))
    bad = written.where(F.col("price").isNull() | (F.col("price") <= 0))
    write_partitions(bad, quarantine_path, ["symbol", "date"])


def trade_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the trades into a fresh table and reads it back."""
    path = fresh_path(spark, "trades")
    ingest_trades(spark, _trades(spark, tables_dir), path, f"{path}_quarantine")
    return read_partitions(spark, path, TRADE_TABLE).select(*TRADE_COLUMNS)


TRADE_INGEST_SQL = f"""
SELECT trade_id, symbol, {decimal_sql("price")} AS price, {decimal_sql("qty")} AS qty,
  {decimal_sql("quote_qty")} AS quote_qty, {ms_timestamp_sql("trade_time")} AS time,
  is_buyer_maker, is_best_match, CAST({ms_timestamp_sql("trade_time")} AS DATE) AS date
FROM ({_DISTINCT_TRADES_SQL})
"""


# -- projections -------------------------------------------------------------

def numeric_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade row's decimal text as doubles (bad text to null)."""
    return _trades(spark, tables_dir).select(
        "trade_id",
        parse_decimal("price").alias("price"),
        parse_decimal("qty").alias("qty"),
        parse_decimal("quote_qty").alias("quote_qty"),
    )


NUMERIC_CAST_SQL = f"""
SELECT trade_id, {decimal_sql("price")} AS price, {decimal_sql("qty")} AS qty,
  {decimal_sql("quote_qty")} AS quote_qty FROM trade_history
"""


def epoch_ms_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trades' epoch-millisecond times as UTC timestamps."""
    return distinct_trades(_trades(spark, tables_dir)).select(
        "trade_id", "trade_time", ms_to_ts("trade_time").alias("time")
    )


EPOCH_MS_TO_TIMESTAMP_SQL = f"""
SELECT DISTINCT trade_id, trade_time, {ms_timestamp_sql("trade_time")} AS time FROM trade_history
"""


def trade_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade row as time, price text, symbol and id."""
    return _trades(spark, tables_dir).select(
        ms_to_ts("trade_time").alias("time"), "price", "symbol", F.col("trade_id").alias("id")
    )


TRADE_NORMALIZE_SQL = f"""
SELECT {ms_timestamp_sql("trade_time")} AS time, price, symbol, trade_id AS id FROM trade_history
"""


def export_trades_json(trades: DataFrame, path: str) -> None:
    """Distinct trades as JSON Lines records {time, price} in one folder per
    upper-cased symbol; each exported symbol folder is replaced."""
    records = distinct_trades(trades).select(
        iso_utc_millis_text("trade_time").alias("time"),
        "price",
        F.upper("symbol").alias("symbol"),
    )
    export_json(records, path, "symbol")


EXPORTED_TRADES = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]
)


def read_exported_trades(spark: SparkSession, path: str) -> DataFrame:
    exported = spark.read.schema(EXPORTED_TRADES).json(path)
    return exported.select(
        "symbol",
        F.try_to_timestamp("time", F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")).alias("time"),
        "price",
    )


def json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports distinct trades to fresh JSON folders and reads them back."""
    path = fresh_path(spark, "trades-json")
    export_trades_json(_trades(spark, tables_dir), path)
    return read_exported_trades(spark, path)


JSON_EXPORT_SQL = f"""
SELECT upper(symbol) AS symbol, {ms_timestamp_sql("trade_time")} AS time, price
FROM ({_DISTINCT_TRADES_SQL})
"""


def symbol_asset_codes(trades: DataFrame, asset_map: DataFrame) -> DataFrame:
    """Per traded symbol: the live path's 3-letter asset code, the mapped
    base asset and whether another traded symbol shares the code.

    Both sides are one row per symbol.  The join carries no broadcast hint:
    Spark broadcasts a side only when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks
    this at run time) and shuffles both sides otherwise.
    """
    symbols = trades.select("symbol").distinct().withColumn("asset_code", code_expr("symbol"))
    mapped = symbols.join(asset_map.select("symbol", "base_asset"), "symbol", "left")
    sharing = F.count(F.lit(1)).over(Window.partitionBy("asset_code"))
    return mapped.select(
        "symbol", "asset_code", "base_asset", (sharing > 1).alias("collides")
    )


def asset_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset codes of all traded symbols, with collisions flagged."""
    return symbol_asset_codes(
        _trades(spark, tables_dir), read_table(spark, tables_dir, "asset_map")
    )


ASSET_CODE_SQL = """
WITH s AS (SELECT DISTINCT symbol FROM trade_history),
c AS (SELECT symbol, upper(substr(symbol, 1, 3)) AS asset_code FROM s)
SELECT c.symbol, c.asset_code, m.base_asset,
  count(*) OVER (PARTITION BY c.asset_code) > 1 AS collides
FROM c LEFT JOIN asset_map m ON m.symbol = c.symbol
"""


# -- direction labels and exits ------------------------------------------------

def labelled_trades(trades: DataFrame) -> DataFrame:
    """Distinct trades with a readable price, labelled up (1) or not (0)
    against the symbol's previous such trade."""
    priced = trades.select(
        "trade_id", "symbol", "trade_time", parse_decimal("price").alias("price")
    ).where(F.col("price").isNotNull())
    return direction_labels(priced)


def direction_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up/down labels of every trade against its symbol's previous trade."""
    return labelled_trades(_trades(spark, tables_dir))


_LABELS_SQL = f"""
labels AS (
  SELECT trade_id, symbol, {ms_timestamp_sql("trade_time")} AS time,
    trade_time // 1000 AS time_numeric, price, prev_price,
    CAST(CASE WHEN price > prev_price THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM (
    SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY trade_time, trade_id) AS prev_price
    FROM (SELECT trade_id, symbol, trade_time, {decimal_sql("price")} AS price
          FROM ({_DISTINCT_TRADES_SQL})) WHERE price IS NOT NULL
  ) WHERE prev_price IS NOT NULL
)"""

DIRECTION_LABEL_SQL = f"WITH {_LABELS_SQL} SELECT * FROM labels"


def exit_signal(
    spark: SparkSession, tables_dir: str, take_profit: float = 0.05, stop_loss: float = 0.02
) -> DataFrame:
    """SELL/HOLD per trade against the symbol's previous trade."""
    labels = labelled_trades(_trades(spark, tables_dir))
    return labels.select(
        "trade_id", "symbol", "time", "price", "prev_price",
        exit_expr("price", "prev_price", take_profit, stop_loss).alias("sell_signal"),
    )


EXIT_SIGNAL_SQL = f"""
WITH {_LABELS_SQL}
SELECT trade_id, symbol, time, price, prev_price,
  CASE WHEN price > prev_price * 1.05 OR price < prev_price * 0.98 THEN 'SELL' ELSE 'HOLD' END
    AS sell_signal
FROM labels
"""


# -- feed ------------------------------------------------------------------------

def decoded_trade_feed(feed: DataFrame) -> DataFrame:
    """Trade-feed messages that parse as trades, one row per message."""
    msg = feed.select("msg_id", "received_at", decode_trade("payload").alias("m"))
    return msg.where(is_trade(F.col("m"))).select(
        "msg_id",
        "received_at",
        F.col("m.symbol").alias("symbol"),
        F.col("m.trade_id").alias("trade_id"),
        parse_decimal("m.price").alias("price"),
        parse_decimal("m.qty").alias("qty"),
        F.col("m.trade_ms").alias("trade_time"),
        F.col("m.buyer_maker").alias("is_buyer_maker"),
    )


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trade rows from the raw trade feed."""
    return decoded_trade_feed(read_table(spark, tables_dir, "trade_feed"))


_FEED_TRADES_SQL = f"""
feed AS (
  SELECT msg_id, received_at, payload->>'$.s' AS symbol, CAST(payload->>'$.t' AS BIGINT) AS trade_id,
    {decimal_sql("payload->>'$.p'")} AS price, {decimal_sql("payload->>'$.q'")} AS qty,
    CAST(payload->>'$.T' AS BIGINT) AS trade_time, CAST(payload->>'$.m' AS BOOLEAN) AS is_buyer_maker
  FROM trade_feed WHERE json_valid(payload) AND payload->>'$.e' = 'trade'
)"""

DECODE_MESSAGES_SQL = f"WITH {_FEED_TRADES_SQL} SELECT * FROM feed"


def tick_union(trades: DataFrame, feed: DataFrame) -> DataFrame:
    """History trades and captured feed trades as one tick table, all
    repeats kept, columns matched by name."""
    history = trades.select(
        F.lit("history").alias("source"), "symbol", "trade_id",
        ms_to_ts("trade_time").alias("time"), parse_decimal("price").alias("price"),
    )
    captured = decoded_trade_feed(feed).select(
        F.lit("feed").alias("source"), "symbol", "trade_id",
        ms_to_ts("trade_time").alias("time"), "price",
    )
    return history.unionByName(captured)


def trade_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History plus feed trades, keeping duplicates."""
    return tick_union(_trades(spark, tables_dir), read_table(spark, tables_dir, "trade_feed"))


TRADE_UNION_SQL = f"""
WITH {_FEED_TRADES_SQL}
SELECT 'history' AS source, symbol, trade_id, {ms_timestamp_sql("trade_time")} AS time,
  {decimal_sql("price")} AS price FROM trade_history
UNION ALL
SELECT 'feed', symbol, trade_id, {ms_timestamp_sql("trade_time")}, price FROM feed
"""


# -- candles ------------------------------------------------------------------

def candles_from_trades(trades: DataFrame, width_ms: int = 60_000) -> DataFrame:
    """Candles of ``width_ms`` per symbol from landed trades, with the columns
    of the candle table.

    Trades without a price above 0 are left out, and an unreadable quantity
    counts as 0.  A busy symbol is aggregated before the shuffle, and its
    minutes spread over tasks.
    """
    priced = typed_trades(trades).where(F.col("price") > 0).withColumn("start", floor_div("trade_time", width_ms) * width_ms)
    at = F.struct("trade_time", "trade_id")
    taken = F.col("is_buyer_maker") == F.lit(False)

    def total(quantity: str, of=F.lit(True)):
        return F.sum(F.when(of, F.coalesce(quantity, F.lit(0.0))).otherwise(0.0))

    return priced.groupBy("symbol", "start").agg(
        F.min_by("price", at).alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", at).alias("close"),
        total("qty").alias("volume"), total("quote_qty").alias("quote_asset_volume"),
        F.count(F.lit(1)).alias("number_of_trades"),
        total("qty", taken).alias("taker_buy_base_asset_volume"),
        total("quote_qty", taken).alias("taker_buy_quote_asset_volume"),
    ).select(
        "symbol", ms_to_ts("start").alias("timestamp"), "open", "high", "low", "close", "volume",
        (F.col("start") + width_ms - 1).alias("close_time"), "quote_asset_volume", "number_of_trades",
        "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume", utc_date("start").alias("date"),
    )


def trade_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute candles of every traded symbol, for the candle jobs."""
    return candles_from_trades(_trades(spark, tables_dir))


TRADE_CANDLES_SQL = f"""
WITH t AS (
  SELECT symbol, trade_id, trade_time, trade_time // 60000 * 60000 AS start, NOT is_buyer_maker AS taken,
    {decimal_sql("price")} AS price, coalesce({decimal_sql("qty")}, 0) AS qty, coalesce({decimal_sql("quote_qty")}, 0) AS quote
  FROM ({_DISTINCT_TRADES_SQL})
)
SELECT symbol, {ms_timestamp_sql("start")} AS timestamp, first(price ORDER BY trade_time, trade_id) AS open,
  max(price) AS high, min(price) AS low, last(price ORDER BY trade_time, trade_id) AS close, sum(qty) AS volume,
  start + 59999 AS close_time, sum(quote) AS quote_asset_volume, count(*) AS number_of_trades,
  coalesce(sum(qty) FILTER (WHERE taken), 0) AS taker_buy_base_asset_volume,
  coalesce(sum(quote) FILTER (WHERE taken), 0) AS taker_buy_quote_asset_volume,
  CAST({ms_timestamp_sql("start")} AS DATE) AS date
FROM t WHERE price > 0 GROUP BY symbol, start
"""
