"""Live-path jobs over the landed candle and trade feeds: message
validation, closed-bar streams, the keyed live minute table, pair
alignment, lag history, live scoring with write-back, and the
feed-versus-history reconciliation.

Streaming jobs run as bounded, checkpointed replays of the landed feed
(see :mod:`tickline.streaming.jobs`) into fresh tables under the session's
checkpoint folder; each function returns the table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions.numbers import pair_ratio, safe_divide
from tickline.functions.times import epoch_seconds, utc_date
from tickline.operators import bars as bar_ops
from tickline.operators import models as model_ops
from tickline.operators.changes import dates_around, reached
from tickline.operators.sequence import DAY_MS, series_window
from tickline.operators.signals import buy_signal
from tickline.plans.features import training_from
from tickline.plans.models import answer_requests, fit_on_train
from tickline.plans.oracle import clean_bars_sql, decimal_sql, ms_timestamp_sql
from tickline.plans.predictions import latest_scores
from tickline.schemas import FEATURES, PAIR
from tickline.session import fresh_path, materialize, scratch_copy
from tickline.sources import versions
from tickline.sources.landed import read_table, stream_table
from tickline.sources.sinks import merge_into, read_partitions
from tickline.streaming import feed as feed_ops
from tickline.streaming import jobs


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kline_feed")


def _run(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


# -- batch views of the feed ---------------------------------------------------------

def closed_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finalized bars of the raw candle feed (batch read)."""
    return feed_ops.closed_bars(_feed(spark, tables_dir)).select("msg_id", "symbol", "open_time")


_CLOSED_SQL = f"""
closed AS (
  SELECT msg_id, received_at, payload->>'$.data.s' AS symbol,
    CAST(payload->>'$.data.k.t' AS BIGINT) AS open_time,
    {decimal_sql("payload->>'$.data.k.o'")} AS open, {decimal_sql("payload->>'$.data.k.h'")} AS high,
    {decimal_sql("payload->>'$.data.k.l'")} AS low, {decimal_sql("payload->>'$.data.k.c'")} AS close,
    {decimal_sql("payload->>'$.data.k.v'")} AS volume
  FROM kline_feed
  WHERE json_valid(payload) AND json_type(payload, '$.data.k') = 'OBJECT'
    AND CAST(payload->>'$.data.k.x' AS BOOLEAN)
)"""

CLOSED_CANDLES_SQL = f"WITH {_CLOSED_SQL} SELECT msg_id, symbol, open_time FROM closed"

QUARANTINE = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("stream", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed messages failing validation, written to a quarantine table with
    the first failed test as reason, and read back."""
    checked = feed_ops.validation_reason(_feed(spark, tables_dir))
    bad = checked.where(F.col("reason").isNotNull()).select("msg_id", "received_at", "stream", "reason")
    path = fresh_path(spark, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.schema(QUARANTINE).parquet(path)


MESSAGE_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT msg_id, received_at, stream,
    CASE
      WHEN NOT coalesce(json_valid(payload), false) THEN 'unparseable'
      WHEN coalesce(json_type(payload, '$.data.k'), '') <> 'OBJECT'
        OR coalesce(payload->>'$.data.e', '') <> 'kline' THEN 'not_candle'
      WHEN {decimal_sql("payload->>'$.data.k.o'")} IS NULL OR {decimal_sql("payload->>'$.data.k.c'")} IS NULL
        OR {decimal_sql("payload->>'$.data.k.h'")} IS NULL OR {decimal_sql("payload->>'$.data.k.l'")} IS NULL
        OR {decimal_sql("payload->>'$.data.k.v'")} IS NULL THEN 'bad_number'
      WHEN stream IS NULL OR stream <> lower(payload->>'$.data.s') || '@kline_1m' THEN 'bad_symbol'
    END AS reason
  FROM kline_feed
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


# -- stateless streams -------------------------------------------------------------------

def stream_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed-bar messages of the feed, consumed as a checkpointed stream."""
    out, ck = _run(spark, "stream-candles")
    jobs.stream_closed_bars(spark, tables_dir, out, ck)
    return spark.read.parquet(out).select(
        "msg_id", "received_at", "symbol", "open_time", "open", "high", "low", "close", "volume"
    )


STREAM_CANDLES_SQL = f"WITH {_CLOSED_SQL} SELECT * FROM closed"


def stream_candle_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form live feature rows of every closed bar, from the stream."""
    out, ck = _run(spark, "stream-features")
    jobs.stream_bar_features(spark, tables_dir, out, ck)
    return spark.read.parquet(out)


STREAM_CANDLE_FEATURES_SQL = f"""
WITH {_CLOSED_SQL}
SELECT msg_id, symbol, upper(substr(symbol, 1, 3)) AS asset, {ms_timestamp_sql("open_time")} AS timestamp,
  strftime({ms_timestamp_sql("open_time")}, '%Y-%m-%dT%H:%M:%S+00:00') AS time_iso,
  open_time // 1000 AS time_numeric, close, volume,
  CASE WHEN low <> 0 THEN (close - low) / low END AS price_change, high - low AS volatility
FROM closed
"""


def stream_trade_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade ticks captured from the trade feed into per-symbol JSON files
    in a bounded run, read back."""
    out, ck = _run(spark, "trade-capture")
    jobs.stream_trade_ticks(spark, tables_dir, out, ck)
    return jobs.read_trade_ticks(spark, out)


def capture_for(
    spark: SparkSession, tables_dir: str, base: str, seconds: float, every: str = "1 second", max_files: int | None = None
) -> DataFrame:
    """Captures the trade feed for a set time into the files under ``base``
    and returns all ticks captured there.  The next call takes up the feed
    where this one stopped; no tick is lost or repeated."""
    query = jobs.stream_trade_ticks(spark, tables_dir, f"{base}/ticks", f"{base}/checkpoint", max_files=max_files, every=every)
    jobs.run_for(query, seconds)
    return jobs.read_trade_ticks(spark, f"{base}/ticks")


def timed_trade_capture(spark: SparkSession, tables_dir: str, seconds: float = 3) -> DataFrame:
    """Trade ticks captured in two sessions of a set time each."""
    base = fresh_path(spark, "timed-capture")
    capture_for(spark, tables_dir, base, seconds)
    return capture_for(spark, tables_dir, base, seconds)


STREAM_TRADE_CAPTURE_SQL = f"""
SELECT msg_id, payload->>'$.s' AS symbol, CAST(payload->>'$.t' AS BIGINT) AS trade_id,
  {ms_timestamp_sql("CAST(payload->>'$.T' AS BIGINT)")} AS time, {decimal_sql("payload->>'$.p'")} AS price
FROM trade_feed WHERE json_valid(payload) AND payload->>'$.e' = 'trade'
"""


# -- keyed upserts -----------------------------------------------------------------------

def stream_late_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every closed bar upserted by symbol and minute (last received wins)."""
    out, ck = _run(spark, "late-bars")
    jobs.stream_late_bars(spark, tables_dir, out, ck)
    return jobs.read_late_bars(spark, out)


_LATE_SQL = f"""
{_CLOSED_SQL},
late AS (
  SELECT symbol, upper(substr(symbol, 1, 3)) AS asset, open_time // 1000 AS time_numeric,
    {ms_timestamp_sql("open_time")} AS timestamp, close, high, low, volume,
    CASE WHEN low <> 0 THEN (close - low) / low END AS price_change, high - low AS volatility, msg_id
  FROM closed
  QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY received_at DESC, msg_id DESC) = 1
)"""

STREAM_LATE_UPSERT_SQL = f"WITH {_LATE_SQL} SELECT * FROM late"


def live_table(spark: SparkSession, tables_dir: str) -> str:
    """Runs the live-table stream into a fresh table; returns its path."""
    out, ck = _run(spark, "live-table")
    jobs.stream_live_table(spark, tables_dir, out, ck)
    return out


def live_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live BTC/ETH minute table maintained from the candle feed."""
    return feed_ops.live_rows_from_state(jobs.read_live(spark, live_table(spark, tables_dir)))


_LIVE_SQL = f"""
{_CLOSED_SQL},
latest AS (
  SELECT * FROM closed WHERE symbol IN ('BTCUSDT', 'ETHUSDT')
  QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY received_at DESC, msg_id DESC) = 1
),
live AS (
  SELECT {ms_timestamp_sql("open_time")} AS timestamp, open_time // 1000 AS time_numeric,
    max(close) FILTER (WHERE symbol = 'BTCUSDT') AS BTC_close,
    max(volume) FILTER (WHERE symbol = 'BTCUSDT') AS BTC_volume,
    max(CASE WHEN low <> 0 THEN (close - low) / low END) FILTER (WHERE symbol = 'BTCUSDT') AS BTC_price_change,
    max(high - low) FILTER (WHERE symbol = 'BTCUSDT') AS BTC_volatility,
    max(close) FILTER (WHERE symbol = 'ETHUSDT') AS ETH_close,
    max(volume) FILTER (WHERE symbol = 'ETHUSDT') AS ETH_volume,
    max(CASE WHEN low <> 0 THEN (close - low) / low END) FILTER (WHERE symbol = 'ETHUSDT') AS ETH_price_change,
    max(high - low) FILTER (WHERE symbol = 'ETHUSDT') AS ETH_volatility
  FROM latest GROUP BY open_time
)"""

LIVE_TABLE_UPSERT_SQL = f"WITH {_LIVE_SQL} SELECT * FROM live"


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live minutes carrying every field of both assets."""
    live = feed_ops.live_rows_from_state(jobs.read_live(spark, live_table(spark, tables_dir)))
    return live.na.drop(subset=feed_ops.LIVE_COLUMNS)


COMPLETE_ROWS_SQL = f"""
WITH {_LIVE_SQL}
SELECT * FROM live WHERE BTC_close IS NOT NULL AND BTC_volume IS NOT NULL
  AND BTC_price_change IS NOT NULL AND BTC_volatility IS NOT NULL AND ETH_close IS NOT NULL
  AND ETH_volume IS NOT NULL AND ETH_price_change IS NOT NULL AND ETH_volatility IS NOT NULL
"""

WRITEBACK_COLUMNS = [*feed_ops.LIVE_COLUMNS, "BTC_close_prediction", "BTC_ETH_ratio", "BTC_buy_sell_signal"]


def read_live_with_scores(spark: SparkSession, path: str) -> DataFrame:
    table = jobs.read_live(spark, path)
    rows = feed_ops.live_rows_from_state(table.select("open_time", "BTC", "ETH"))
    scores = table.select(
        epoch_seconds("open_time").alias("time_numeric"),
        F.col("score.BTC_close_prediction").alias("BTC_close_prediction"),
        F.col("score.BTC_ETH_ratio").alias("BTC_ETH_ratio"),
        F.col("score.BTC_buy_sell_signal").alias("BTC_buy_sell_signal"),
    )
    return rows.join(scores, "time_numeric").select(*WRITEBACK_COLUMNS)


def write_back_scores(spark: SparkSession, scores: DataFrame, path: str) -> None:
    """Merges (open_time, prediction, ratio, signal) rows into the live
    table's score field; the latest scoring of a minute wins."""
    updates = scores.select(
        "open_time",
        F.struct(
            F.current_timestamp().alias("scored_at"),
            F.col("BTC_close_prediction"),
            F.col("BTC_ETH_ratio"),
            F.col("BTC_buy_sell_signal"),
            (F.col("unscored_because") if "unscored_because" in scores.columns else F.lit(None).cast("string")).alias("unscored_because"),
        ).alias("score"),
    )
    jobs.upsert_live(spark, updates, path)


def prediction_writeback(spark: SparkSession, tables_dir: str, model_version: str = "lr-00a") -> DataFrame:
    """One logged model's predictions, the ratio and the buy/sell signal
    written onto the live table; unscored minutes keep nulls."""
    path = live_table(spark, tables_dir)
    log = read_table(spark, tables_dir, "prediction_log").where(
        F.col("model_version") == model_version
    ).where(F.col("btc_close_prediction").isNotNull() & ~F.isnan("btc_close_prediction"))
    preds = latest_scores(log).select("time_numeric", "prediction")
    live = feed_ops.live_rows_from_state(jobs.read_live(spark, path))
    ratio = pair_ratio("BTC_close", "ETH_close")
    scored = live.join(preds, "time_numeric").where(ratio.isNotNull()).select(
        (F.col("time_numeric") * 1000).alias("open_time"),
        F.col("prediction").alias("BTC_close_prediction"),
        ratio.alias("BTC_ETH_ratio"),
        buy_signal("prediction", "BTC_close").alias("BTC_buy_sell_signal"),
    )
    write_back_scores(spark, scored, path)
    return read_live_with_scores(spark, path)


PREDICTION_WRITEBACK_SQL = f"""
WITH {_LIVE_SQL},
p AS (
  SELECT time_numeric, arg_max(btc_close_prediction, scored_at) AS prediction FROM prediction_log
  WHERE model_version = 'lr-00a' AND btc_close_prediction IS NOT NULL AND NOT isnan(btc_close_prediction)
  GROUP BY time_numeric
),
j AS (
  SELECT live.*, p.prediction,
    p.prediction IS NOT NULL AND BTC_close IS NOT NULL AND ETH_close IS NOT NULL AND ETH_close <> 0 AS ok
  FROM live LEFT JOIN p ON live.time_numeric = p.time_numeric
)
SELECT timestamp, time_numeric, BTC_close, BTC_volume, BTC_price_change, BTC_volatility, ETH_close,
  ETH_volume, ETH_price_change, ETH_volatility,
  CASE WHEN ok THEN prediction END AS BTC_close_prediction,
  CASE WHEN ok THEN BTC_close / ETH_close END AS BTC_ETH_ratio,
  CASE WHEN ok THEN prediction > BTC_close END AS BTC_buy_sell_signal
FROM j
"""


# -- stateful pair streams -------------------------------------------------------------------

def stream_pair_align(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BTC/ETH minutes joined in the stream on first arrival of both bars."""
    out, ck = _run(spark, "pair-align")
    jobs.stream_first_pairs(spark, tables_dir, out, ck)
    return spark.read.parquet(out)


HISTORY_COLUMNS = [
    "time_numeric", "BTC_close", "ETH_close", "BTC_ETH_ratio",
    "BTC_lag_1", "BTC_lag_3", "ETH_lag_1", "ETH_lag_3",
]


def batch_history(live: DataFrame, bucket_ms: int = DAY_MS) -> DataFrame:
    """Batch form of the history stream over live minute rows: complete
    minutes with the closes of their 1st-3rd latest earlier complete
    minutes (as open_time, closes, volumes and the lags)."""
    complete = live.where(F.col("BTC_close").isNotNull() & F.col("ETH_close").isNotNull())
    complete = complete.withColumn("open_time", F.col("time_numeric") * 1000)

    def compute(f, w):
        for a in ("BTC", "ETH"):
            for n in (1, 2, 3):
                f = f.withColumn(f"{a}_lag_{n}", F.lag(f"{a}_close", n).over(w))
        return f

    lagged = series_window(
        complete, keys=[], order=["time_numeric"], time_col="open_time", width=bucket_ms,
        compute=compute, back=3,
    )
    return lagged.where(F.col("BTC_lag_3").isNotNull())


def _with_ratio(rows: DataFrame) -> DataFrame:
    return rows.withColumn("BTC_ETH_ratio", pair_ratio("BTC_close", "ETH_close"))


def touched_history(spark: SparkSession, live_path: str, touched: DataFrame, depth: int = 3) -> DataFrame:
    """``batch_history`` of the stored minutes that changes at the ``touched``
    ones (``open_time``, ``date``) can alter: these, and up to ``depth``
    complete minutes after each.  Only the dates that hold them and their
    history are read.  Minutes without enough history, or no longer complete,
    have null lags."""
    both = F.col("BTC_close").isNotNull() & F.col("ETH_close").isNotNull()

    def live(dates: list | None = None) -> DataFrame:
        stored = jobs.read_live(spark, live_path)
        if dates is not None:
            stored = stored.where(F.col("date").isin(dates))
        return feed_ops.live_rows_from_state(stored).withColumn("date", utc_date(F.col("time_numeric") * 1000))

    stored = [dt.date.fromisoformat(name.removeprefix("date=")) for name in versions.partitions(spark, live_path)]
    changed = [row[0] for row in touched.select("date").distinct().collect()]
    complete = jobs.read_live(spark, live_path).where(F.col("BTC.close").isNotNull() & F.col("ETH.close").isNotNull())
    near = live(dates_around(complete, stored, changed, depth))
    marked = near.withColumn("open_time", F.col("time_numeric") * 1000).join(
        touched.select("open_time", F.lit(True).alias("changed")), "open_time", "left"
    ).withColumn("changed", F.coalesce("changed", F.lit(False))).where(both | F.col("changed"))
    incomplete = marked.where(~both).count()
    rows = reached(marked, "open_time", depth, incomplete).drop("open_time", "changed", "date")
    lags = [f"{a}_lag_{n}" for a in PAIR for n in (1, 2, 3)]
    return rows.join(batch_history(near.drop("date")).select("time_numeric", *lags), "time_numeric", "left")


HISTORY = T.StructType(
    [
        T.StructField("time_numeric", T.LongType()),
        T.StructField(
            "latest",
            T.StructType(
                [T.StructField("stored_at", T.TimestampType())]
                + [T.StructField(c, T.DoubleType()) for c in HISTORY_COLUMNS[1:]]
            ),
        ),
        T.StructField("date", T.DateType()),
    ]
)


def run_history(
    spark: SparkSession, tables_dir: str, base: str, max_files: int | None = None, every: str | None = None
):
    """Keeps the live table under ``base`` current and, after each
    micro-batch, the history of the minutes it touched."""
    live_path = f"{base}/live"

    def store(touched: DataFrame) -> None:
        rows = _with_ratio(touched_history(spark, live_path, touched)).select(
            "time_numeric",
            F.struct(F.current_timestamp().alias("stored_at"), *HISTORY_COLUMNS[1:]).alias("latest"),
            utc_date(F.col("time_numeric") * 1000).alias("date"),
        )
        merge_into(
            spark, rows, f"{base}/history", keys=["time_numeric"], partition_col="date",
            merge=[F.max("latest").alias("latest")], schema=HISTORY,
        )

    return jobs.stream_live_table(
        spark, tables_dir, live_path, f"{base}/checkpoint", max_files=max_files, every=every, then=store
    )


def read_history(spark: SparkSession, base: str) -> DataFrame:
    table = read_partitions(spark, f"{base}/history", HISTORY).where(F.col("latest.BTC_lag_3").isNotNull())
    return table.select("time_numeric", *[F.col("latest")[c].alias(c) for c in HISTORY_COLUMNS[1:]])


def stream_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete minutes with ratio and true lags, kept current from the feed.

    Lags come from the stored live table, so the stream itself holds no
    state, and late or revised bars correct the minutes after them.
    """
    base = fresh_path(spark, "history")
    run_history(spark, tables_dir, base)
    return read_history(spark, base)


# -- live scoring -------------------------------------------------------------------------------

SPEC = T.StructType(
    [T.StructField("price_change", T.StringType()), T.StructField("volatility", T.StringType())]
)
# The feature definitions the close-price model is trained with: the
# close-to-close return and the three-row close range.
TRAINED_SPEC = ("close_return", "close_range")


def save_model_with_spec(spark: SparkSession, model: PipelineModel, path: str, spec=TRAINED_SPEC) -> None:
    model_ops.save_model(model, path)
    spark.createDataFrame([spec], SPEC).write.mode("overwrite").json(f"{path}_spec")


def load_spec(spark: SparkSession, path: str) -> tuple[str, str]:
    row = spark.read.schema(SPEC).json(f"{path}_spec").first()
    return row["price_change"], row["volatility"]


def live_features(rows: DataFrame, spec: tuple[str, str]) -> DataFrame:
    """The twelve model features of live rows carrying closes, volumes,
    intrabar change/range and lags 1-3, per the model's feature spec."""
    change_def, range_def = spec
    out = rows.withColumn("BTC_ETH_ratio", pair_ratio("BTC_close", "ETH_close"))
    for a in ("BTC", "ETH"):
        close, l1, l2 = F.col(f"{a}_close"), F.col(f"{a}_lag_1"), F.col(f"{a}_lag_2")
        if change_def == "close_return":
            out = out.withColumn(f"{a}_price_change", safe_divide(close, l1) - F.lit(1.0))
        else:
            out = out.withColumn(f"{a}_price_change", F.col(f"{a}_intrabar_change"))
        if range_def == "close_range":
            out = out.withColumn(f"{a}_volatility", F.greatest(close, l1, l2) - F.least(close, l1, l2))
        else:
            out = out.withColumn(f"{a}_volatility", F.col(f"{a}_intrabar_range"))
    return out


def score_rows(model: PipelineModel, spec, rows: DataFrame) -> DataFrame:
    feats = live_features(rows, spec).where(F.col("BTC_ETH_ratio").isNotNull())
    scored = model_ops.predict(model, feats, "BTC_close_prediction")
    return scored.withColumn(
        "BTC_buy_sell_signal", buy_signal("BTC_close_prediction", "BTC_close")
    )


SIGNAL_COLUMNS = ["time_numeric", "BTC_close", "BTC_ETH_ratio", "BTC_close_prediction", "BTC_buy_sell_signal"]


def run_signals(
    spark: SparkSession, tables_dir: str, model_path: str, live_path: str, checkpoint: str,
    max_files: int | None = None, every: str | None = None,
):
    """Keeps the live table current and scores, after each micro-batch, the
    minutes whose features it changed.  A minute that lost a feature loses
    its score; the stored row says why it has none."""
    model, spec = model_ops.load_model(model_path), load_spec(spark, model_path)
    intrabar = {f"{a}_{old}": f"{a}_intrabar_{new}" for a in PAIR for old, new in (("price_change", "change"), ("volatility", "range"))}

    def score(touched: DataFrame) -> None:
        with scratch_copy(touched_history(spark, live_path, touched).withColumnsRenamed(intrabar), "touched") as rows:
            scores = score_rows(model, spec, rows.where(F.col("BTC_lag_3").isNotNull())).select(
                "time_numeric", "BTC_close_prediction", "BTC_ETH_ratio", "BTC_buy_sell_signal"
            )
            reason = (
                F.when(F.col("BTC_close").isNull() | F.col("ETH_close").isNull(), "incomplete")
                .when(F.col("BTC_lag_3").isNull(), "short_history")
                .when(F.col("BTC_close_prediction").isNull(), "missing_feature")
            )
            found = rows.join(scores, "time_numeric", "left").select(
                (F.col("time_numeric") * 1000).alias("open_time"), "BTC_close_prediction", "BTC_ETH_ratio", "BTC_buy_sell_signal",
                reason.alias("unscored_because"),
            )
            write_back_scores(spark, found, live_path)

    return jobs.stream_live_table(spark, tables_dir, live_path, checkpoint, max_files=max_files, every=every, then=score)


def live_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete live minutes scored with the saved model as their bars
    arrive, late ones included; the scores are stored on the live rows."""
    model_path = fresh_path(spark, "close-model")
    save_model_with_spec(spark, fit_on_train(training_from(spark, tables_dir)), model_path)
    live_path, checkpoint = _run(spark, "signals")
    run_signals(spark, tables_dir, model_path, live_path, checkpoint)
    scored = read_live_with_scores(spark, live_path).where(F.col("BTC_close_prediction").isNotNull())
    return scored.select(*SIGNAL_COLUMNS)


def neighbour_features(live: DataFrame, bucket_ms: int = DAY_MS) -> DataFrame:
    """Complete live minutes with the trained change and range features and,
    per asset, the closes one and three complete minutes later (``next_``)
    and earlier (``past_``)."""
    complete = live.where(F.col("BTC_close").isNotNull() & F.col("ETH_close").isNotNull()).select(
        "time_numeric", *[f"{a}_{m}" for a in PAIR for m in ("close", "volume")]
    )

    def compute(f, w):
        columns = {}
        for a in PAIR:
            close = F.col(f"{a}_close")
            one, two = F.lag(close, 1).over(w), F.lag(close, 2).over(w)
            columns[f"{a}_price_change"] = safe_divide(close, one) - 1
            columns[f"{a}_volatility"] = F.when(two.isNotNull(), F.greatest(close, one, two) - F.least(close, one, two))
            for n in (1, 3):
                columns[f"{a}_next_{n}"] = F.lead(close, n).over(w)
                columns[f"{a}_past_{n}"] = F.lag(close, n).over(w)
        return f.withColumns(columns)

    return _with_ratio(series_window(
        complete, keys=[], order=["time_numeric"], time_col=F.col("time_numeric") * 1000, width=bucket_ms,
        compute=compute, back=3, forward=3,
    ))


def score_both_ways(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predictions of ``neighbour_features`` rows with forward-looking lags
    and with true ones.  Minutes lacking a feature are dropped; those without
    three earlier minutes have no true prediction."""
    lags = [(a, n) for a in PAIR for n in (1, 3)]
    ahead = rows.withColumns({f"{a}_lag_{n}": F.col(f"{a}_next_{n}") for a, n in lags}).na.drop(subset=FEATURES)
    ahead = model_ops.predict(model, ahead, "BTC_close_prediction")
    both = model_ops.predict(
        model, ahead.withColumns({f"{a}_lag_{n}": F.coalesce(f"{a}_past_{n}", F.lit(0.0)) for a, n in lags}), "live_prediction"
    )
    return both.select(
        "time_numeric", "BTC_close", "BTC_ETH_ratio", "BTC_close_prediction",
        buy_signal("BTC_close_prediction", "BTC_close").alias("BTC_buy_sell_signal"),
        F.when(F.col("BTC_past_3").isNotNull(), F.col("live_prediction")).alias("live_prediction"),
    ).withColumn("drift", F.col("BTC_close_prediction") - F.col("live_prediction"))


def serving_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live minutes scored with the live path's original, forward-looking
    lags, and how far each prediction drifts from the one with true lags.

    The feed is drained into the live table first.  Scores come from that
    table, so late and revised bars count and batches leave no trace; they
    are written back onto the minutes they belong to.
    """
    model = fit_on_train(training_from(spark, tables_dir))
    path = live_table(spark, tables_dir)
    live = feed_ops.live_rows_from_state(jobs.read_live(spark, path))
    scored = materialize(score_both_ways(model, neighbour_features(live)), "serving-scores")
    write_back_scores(spark, scored.withColumn("open_time", F.col("time_numeric") * 1000), path)
    return scored


# -- requests ------------------------------------------------------------------------------------

ANSWERS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField(
            "answer",
            T.StructType(
                [
                    T.StructField("client", T.StringType()),
                    T.StructField("BTC_close_prediction", T.DoubleType()),
                    T.StructField("error", T.StringType()),
                ]
            ),
        ),
        T.StructField("date", T.DateType()),
    ]
)


def stream_answers(
    spark: SparkSession, tables_dir: str, model_path: str, path: str, checkpoint: str,
    max_files: int | None = None, every: str | None = None,
):
    """Answers requests as they arrive, keyed by request and arrival: copies
    and replayed batches leave one answer."""
    requests = stream_table(spark, tables_dir, "predict_requests", max_files)
    answers = answer_requests(model_ops.load_model(model_path), requests).select(
        "request_id", "received_at", F.struct("client", "BTC_close_prediction", "error").alias("answer"),
        utc_date(F.unix_millis("received_at")).alias("date"),
    )

    def store(batch: DataFrame, _id: int) -> None:
        merge_into(
            spark, batch, path, keys=["request_id", "received_at"], partition_col="date",
            merge=[F.max("answer").alias("answer")], schema=ANSWERS,
        )

    return jobs._batch_sink(answers, store, checkpoint, every)


def stream_request_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed close-price request answered from the stream with the
    saved model's prediction or an error."""
    model_path = fresh_path(spark, "close-model")
    model_ops.save_model(fit_on_train(training_from(spark, tables_dir)), model_path)
    out, ck = _run(spark, "answers")
    stream_answers(spark, tables_dir, model_path, out, ck)
    return read_partitions(spark, out, ANSWERS).select("request_id", "received_at", "answer.*")


# -- reconciliation ------------------------------------------------------------------------------

def reconcile(feed_bars: DataFrame, clean: DataFrame) -> DataFrame:
    """Symbol-minutes where the stored feed bar and the downloaded bar
    disagree or one is missing, within each symbol's feed span.

    Both sides are matched by one outer join; downloaded bars outside the
    span, one row per symbol, are left out before it.
    """
    spans = feed_bars.groupBy("symbol").agg(
        F.min("time_numeric").alias("lo"), F.max("time_numeric").alias("hi")
    )
    batch = clean.select(
        "symbol", epoch_seconds("open_time").alias("time_numeric"), F.col("close").alias("batch_close"),
        F.lit(True).alias("_in_batch"),
    ).join(spans, "symbol").where(F.col("time_numeric").between(F.col("lo"), F.col("hi"))).drop("lo", "hi")
    feed = feed_bars.select("symbol", "time_numeric", F.col("close").alias("feed_close"), F.lit(True).alias("_in_feed"))
    joined = feed.join(batch, ["symbol", "time_numeric"], "full")
    status = (
        F.when(F.col("_in_batch").isNull(), F.lit("feed_only"))
        .when(F.col("_in_feed").isNull(), F.lit("batch_only"))
        .when(~F.col("feed_close").eqNullSafe(F.col("batch_close")), F.lit("differs"))
    )
    return joined.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "symbol", "time_numeric", "feed_close", "batch_close", "status"
    )


def stream_batch_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed-stored bars against downloaded history, every mismatch listed."""
    out, ck = _run(spark, "late-bars")
    jobs.stream_late_bars(spark, tables_dir, out, ck)
    feed_bars = jobs.read_late_bars(spark, out)
    clean = bar_ops.clean_bars(read_table(spark, tables_dir, "kline_bars"), ["close"])
    return reconcile(feed_bars, clean)


STREAM_BATCH_RECONCILE_SQL = f"""
WITH {_LATE_SQL},
spans AS (SELECT symbol, min(time_numeric) AS lo, max(time_numeric) AS hi FROM late GROUP BY symbol),
minutes AS (SELECT symbol, unnest(range(lo, hi + 60, 60)) AS time_numeric FROM spans),
b AS (SELECT symbol, open_time // 1000 AS time_numeric, close FROM ({clean_bars_sql(["close"])})),
j AS (
  SELECT m.symbol, m.time_numeric, l.close AS feed_close, b.close AS batch_close,
    l.symbol IS NOT NULL AS in_feed, b.symbol IS NOT NULL AS in_batch
  FROM minutes m
  LEFT JOIN late l ON l.symbol = m.symbol AND l.time_numeric = m.time_numeric
  LEFT JOIN b ON b.symbol = m.symbol AND b.time_numeric = m.time_numeric
)
SELECT symbol, time_numeric, feed_close, batch_close,
  CASE WHEN NOT in_batch THEN 'feed_only' WHEN NOT in_feed THEN 'batch_only' ELSE 'differs' END AS status
FROM j
WHERE (in_feed OR in_batch)
  AND NOT (in_feed AND in_batch AND feed_close IS NOT DISTINCT FROM batch_close)
"""


# -- feature drift between the live and the training path ----------------------------------

_DRIFT_FEATURES = [f"{a}_{m}" for a in ("BTC", "ETH") for m in ("price_change", "volatility")]


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: how far the live path's features drift from the training
    path's on the same minutes.

    The live rows carry the intrabar change ``(close - low) / low`` and range
    ``high - low`` under the names the model was trained with as the
    close-to-close return and three-row close range.  Minutes present in
    both the live minute table (last received bars of the feed) and the
    historical feature table are joined on their key; per day the job
    reports the matched minutes and, per feature, the mean absolute
    difference and the mean of each side (nulls ignored).
    """
    live_rows = feed_ops.live_rows(_feed(spark, tables_dir)).select(
        "time_numeric", *[F.col(f).alias(f"live_{f}") for f in _DRIFT_FEATURES]
    )
    history = bar_ops.historical_features(read_table(spark, tables_dir, "kline_bars")).select(
        "time_numeric", *[F.col(f).alias(f"train_{f}") for f in _DRIFT_FEATURES]
    )
    joined = live_rows.join(history, "time_numeric")
    measures = []
    for f in _DRIFT_FEATURES:
        live_value, train_value = F.col(f"live_{f}"), F.col(f"train_{f}")
        measures += [
            F.avg(F.abs(live_value - train_value)).alias(f"{f}_abs_diff"),
            F.avg(live_value).alias(f"{f}_live_mean"),
            F.avg(train_value).alias(f"{f}_train_mean"),
        ]
    return joined.groupBy(utc_date(F.col("time_numeric") * 1000).alias("date")).agg(
        F.count(F.lit(1)).alias("minutes"), *measures
    )
