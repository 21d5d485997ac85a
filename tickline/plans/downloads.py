"""Raw candle downloads: JSON lists of bars, each a list of twelve unnamed
values, as the exchange's history endpoint returns them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.plans.candles import CANDLE_TABLE, STORED_CANDLES, candle_table, ingest_candles
from tickline.schemas import KLINE_BARS
from tickline.session import scratch_copy
from tickline.sources.sinks import merge_into, read_partitions

#: What the values of a bar mean, by position.
POSITIONS = [
    "open_time", "open", "high", "low", "close", "volume", "close_time", "quote_asset_volume", "number_of_trades",
    "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume", "ignore",
]

_DOWNLOAD = [T.StructField("symbol", T.StringType()), T.StructField("landed_at", T.TimestampType())]
_DATE = T.StructField("date", T.DateType())
COUNTS = ["bars", "damaged", "added", "revised", "unchanged"]
DAMAGED_BARS = T.StructType([*_DOWNLOAD, T.StructField("position", T.IntegerType()), T.StructField("bar", T.StringType()), _DATE])
IMPORT_LOG = T.StructType(
    [
        *_DOWNLOAD,
        T.StructField("first", T.StructType([T.StructField("imported_at", T.TimestampType()), *[T.StructField(c, T.LongType()) for c in COUNTS]])),
        _DATE,
    ]
)


def decode_downloads(downloads: DataFrame) -> DataFrame:
    """One row per received bar of ``downloads`` (``symbol``, ``landed_at``,
    ``body``): its ``position``, its ``values`` as text, and whether it is
    ``damaged``, which is any bar without exactly twelve values or with a time
    that is no number.  A body that is not a list counts as one damaged bar."""
    bars = F.from_json("body", "array<array<string>>")
    rows = downloads.select("symbol", "landed_at", F.posexplode(F.coalesce(bars, F.array(F.array(F.col("body"))))).alias("position", "values"))
    open_time = F.get("values", F.lit(0)).try_cast("long")
    whole = (F.coalesce(F.size("values"), F.lit(0)) == len(POSITIONS)) & open_time.isNotNull()
    return rows.withColumn("damaged", ~whole)


def named_bars(decoded: DataFrame) -> DataFrame:
    """The undamaged bars with named columns, typed as landed candles are."""
    types = {f.name: f.dataType for f in KLINE_BARS.fields}

    def value(name: str) -> Column:
        return F.get("values", F.lit(POSITIONS.index(name))).try_cast(types[name]).alias(name)

    return decoded.where(~F.col("damaged")).select(*[value(c) if c in POSITIONS else F.col(c) for c in KLINE_BARS.names])


def import_downloads(spark: SparkSession, downloads: DataFrame, table: str) -> None:
    """Merges raw downloads into the candle table at ``table``.

    Damaged bars go to ``<table>_damaged`` with their download, and
    ``<table>_imports`` says what each download brought when it was first
    imported: bars new to the table, bars that changed a stored one, and bars
    that changed nothing.  Downloads take effect in the order in which they
    landed, also when they are imported late or again.
    """
    with scratch_copy(decode_downloads(downloads), "decoded") as decoded:
        damaged = decoded.where("damaged").select(
            "symbol", "landed_at", F.col("position").cast("int").alias("position"), F.to_json("values").alias("bar"), F.to_date("landed_at").alias("date")
        )
        merge_into(
            spark, damaged, f"{table}_damaged", keys=["symbol", "landed_at", "position"], partition_col="date",
            merge=[F.max("bar").alias("bar")], schema=DAMAGED_BARS,
        )
        bars = named_bars(decoded)
        with scratch_copy(candle_table(bars), "typed") as typed:
            dates = [r[0] for r in typed.select("date").distinct().collect()]
            effects = _effects(read_partitions(spark, table, STORED_CANDLES), typed, dates)
            received = decoded.groupBy("symbol", "landed_at").agg(F.count(F.lit(1)).alias("bars"), F.count_if("damaged").alias("damaged"))
            log = received.join(effects, ["symbol", "landed_at"], "left").select(
                "symbol", "landed_at",
                F.struct(F.current_timestamp().alias("imported_at"), *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS]).alias("first"),
                F.to_date("landed_at").alias("date"),
            )
            merge_into(
                spark, log, f"{table}_imports", keys=["symbol", "landed_at"], partition_col="date", merge=[F.min("first").alias("first")], schema=IMPORT_LOG
            )
            ingest_candles(spark, bars, table, typed, dates)


def _effects(stored: DataFrame, new: DataFrame, dates: list[date]) -> DataFrame:
    """Per download how many of its bars, all of ``dates``, are added, revised and unchanged."""
    values = F.struct(*[c for c in CANDLE_TABLE.names if c not in ("symbol", "timestamp", "date")]).alias("values")
    row = lambda df, own: df.select("symbol", "timestamp", "landed_at", values, F.lit(own).alias("new"))
    minute = Window.partitionBy("symbol", "timestamp")
    both = row(stored.where(F.col("date").isin(dates)), False).unionByName(row(new, True))
    before = F.lag(F.struct("values")).over(minute.orderBy("landed_at", "new"))
    known = F.max(F.when(~F.col("new"), F.col("landed_at"))).over(minute)
    compared = both.withColumn("before", before).withColumn("known", known).where("new")
    effect = (
        F.when(F.col("landed_at") <= F.col("known"), "unchanged")
        .when(F.col("before").isNull(), "added")
        .when(F.col("before.values").eqNullSafe(F.col("values")), "unchanged")
        .otherwise("revised")
    )
    counts = [F.count_if(F.col("effect") == name).alias(name) for name in COUNTS[2:]]
    return compared.withColumn("effect", effect).groupBy("symbol", "landed_at").agg(*counts)


def read_import_log(spark: SparkSession, table: str) -> DataFrame:
    log = read_partitions(spark, f"{table}_imports", IMPORT_LOG)
    return log.select("symbol", "landed_at", *[F.col("first")[c].alias(c) for c in COUNTS])
