"""Model jobs: the close-price linear model (scaling, fit, prediction,
save/load, portable coefficients, the train/test report and bulk request
scoring) and the trade-direction forest with its per-symbol report.

Each public function takes a Spark session and the folder holding the
landed tables and returns a lazy DataFrame.  Fitted models are saved under
the session's checkpoint folder.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.functions.messages import is_json
from tickline.functions.times import epoch_seconds
from tickline.operators import bars as bar_ops
from tickline.operators import models as model_ops
from tickline.operators import series
from tickline.operators.evaluation import (
    classification_metrics,
    confusion_counts,
    regression_metrics,
)
from tickline.operators.least_squares import group_factors, group_weights, reduced, solved, weighted
from tickline.operators.lookup import latest_as_of
from tickline.operators.sequence import DAY_MS, HOUR_MS, chronological_split, series_window, with_row_index
from tickline.operators.signals import buy_signal, exit_signal, with_positions
from tickline.plans.features import _LAGGED_SQL, complete_pair_minutes, training_from
from tickline.plans.trades import labelled_trades
from tickline.schemas import FEATURES, LABEL, PAIR
from tickline.session import fresh_path, materialize
from tickline.sources.landed import read_table


def fit_on_train(training: DataFrame) -> PipelineModel:
    """Scaler and regressor fitted on the training split only."""
    return model_ops.fit_close_model(training.where(F.col("split") == "train"))


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve features scaled to the training split's range."""
    return model_ops.scale_to_train(training_from(spark, tables_dir)).select(
        "time_numeric", "split", "scaled"
    )


def _scaled_sql() -> str:
    stats = ", ".join(
        f"min({f}) FILTER (WHERE split = 'train') AS lo_{i}, "
        f"max({f}) FILTER (WHERE split = 'train') AS hi_{i}"
        for i, f in enumerate(FEATURES)
    )
    scaled = ", ".join(
        f"CASE WHEN hi_{i} = lo_{i} THEN 0.5 ELSE ({f} - lo_{i}) / (hi_{i} - lo_{i}) END"
        for i, f in enumerate(FEATURES)
    )
    return (
        f"WITH {_LAGGED_SQL}, stats AS (SELECT {stats} FROM training) "
        f"SELECT time_numeric, split, [{scaled}] AS scaled FROM training, stats"
    )


MINMAX_SCALE_SQL = _scaled_sql()


def linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fitted values on the training rows; the fitted model is
    saved for later scoring."""
    training = training_from(spark, tables_dir)
    model = fit_on_train(training)
    model_ops.save_model(model, fresh_path(spark, "close-model"))
    train = training.where(F.col("split") == "train")
    return model_ops.predict(model, train).select("time_numeric", "BTC_close", "prediction")


def linear_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual and predicted close for the test rows."""
    training = training_from(spark, tables_dir)
    model = fit_on_train(training)
    test = training.where(F.col("split") == "test")
    return model_ops.predict(model, test).select(
        "time_numeric", "timestamp", "BTC_close", "prediction"
    )


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the model (overwriting), reloads it and scores every training
    row with both copies."""
    training = training_from(spark, tables_dir)
    model = fit_on_train(training)
    path = fresh_path(spark, "close-model")
    model_ops.save_model(model, path)
    model_ops.save_model(model, path)
    reloaded = model_ops.load_model(path)
    before = model_ops.predict(model, training, "prediction_before")
    after = model_ops.predict(reloaded, before, "prediction_after")
    return after.select("time_numeric", "prediction_before", "prediction_after")


def model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named weights of the fitted model for scaled and raw inputs; the model
    and the weight table are saved."""
    training = training_from(spark, tables_dir)
    model = fit_on_train(training)
    path = fresh_path(spark, "close-model")
    model_ops.save_model(model, path)
    table = model_ops.coefficient_table(spark, model)
    table.write.mode("overwrite").parquet(f"{path}_coefficients")
    return spark.read.parquet(f"{path}_coefficients").select(
        "position", "feature", "weight", "min", "max", "raw_weight"
    )


def split_report(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """Per split: rows, mae, rmse, r2 of the prediction against ``label`` and
    the long-or-flat backtest profit (signal = prediction > BTC close, held
    on the next row of the same split)."""
    metrics = regression_metrics(scored, label, "prediction", ["split"])
    signals = scored.select(
        "split", "time_numeric", F.col(LABEL).alias("close"),
        buy_signal("prediction", LABEL).alias("signal"),
    )
    profits = with_positions(signals, keys=["split"]).groupBy("split").agg(
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("total_profit")
    )
    return metrics.join(profits, "split", "left").select(
        "split", "rows", "mae", "rmse", "r2",
        F.coalesce("total_profit", F.lit(0.0)).alias("total_profit"),
    )


def regression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits on train, saves the model and reports both splits."""
    training = training_from(spark, tables_dir)
    model = fit_on_train(training)
    model_ops.save_model(model, fresh_path(spark, "close-model"))
    scored = materialize(model_ops.predict(model, training))
    return split_report(scored)


def horizon_report(spark: SparkSession, tables_dir: str, horizon: int = 1) -> DataFrame:
    """The close-price model refitted to forecast: the label is the BTC
    close ``horizon`` rows later, so a buy signal (forecast above the
    current close) is a real prediction.  Fits on the fresh chronological
    train split, saves the model and reports both splits with the horizon."""
    rows = materialize(series.horizon_training(training_from(spark, tables_dir), horizon))
    model = model_ops.fit_close_model(rows.where(F.col("split") == "train"), label="label")
    model_ops.save_model(model, fresh_path(spark, "horizon-model"))
    scored = materialize(model_ops.predict(model, rows))
    return split_report(scored, label="label").select(
        F.lit(horizon).alias("horizon"), "split", "rows", "mae", "rmse", "r2", "total_profit"
    )


def walk_forward(rows: DataFrame, blocks: int = 5) -> DataFrame:
    """The close-price model refitted as history grows.

    ``rows`` (features, BTC_close and ``label``) are cut by time into
    ``blocks`` equal parts.  Each part after the first is forecast by a model
    fitted on all rows before it (one pass over the rows fits all of them), and measured against predicting no change.
    Rows with a null feature are counted but neither fitted nor forecast.
    """
    placed = with_row_index(
        rows, keys=[], order=["time_numeric"], time_col=F.col("time_numeric") * 1000, width=DAY_MS,
        index_col="_at", total_col="_n",
    )
    passed = [(F.col("_at") >= F.floor(F.col("_n") * k / blocks)).cast("int") for k in range(1, blocks)]
    dealt = materialize(placed.withColumn("block", sum(passed, F.lit(1))).drop("_at", "_n"), "blocks")
    spans = materialize(
        dealt.groupBy("block").agg(
            F.count(F.lit(1)).alias("test_rows"), F.min("time_numeric").alias("start_time"),
            F.avg(F.abs(F.col("BTC_close") - F.col("label"))).alias("naive_mae"),
        ).withColumn("train_rows", F.sum("test_rows").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))),
        "spans",
    ).where("block > 1")
    # One small triangle per block; those of earlier blocks add up to a training set.
    width, past, fitted = len(FEATURES) + 2, [], []
    for row in group_factors(dealt, "block", FEATURES, "label").orderBy("block").collect():
        past = [reduced(np.vstack([*past, np.reshape(row["factor"], (width, width))]))]
        fitted.append((row["block"], solved(past[0]).tolist()))
    found = spans.where("train_rows > 0").select("block", "train_rows").collect()
    usable = {r["block"]: max((f for f in fitted if f[0] < r["block"]), default=None) for r in found}
    models = dealt.sparkSession.createDataFrame([(k, f[1]) for k, f in usable.items() if f], "of int, weights array<double>")
    scored = dealt.join(models, F.col("block") == F.col("of")).withColumn("prediction", weighted("weights", FEATURES))
    error = F.col("prediction") - F.col("label")
    gain = F.when(F.col("prediction") > F.col("BTC_close"), F.col("label") - F.col("BTC_close"))
    errors = scored.groupBy("block").agg(
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"), F.sum(gain).alias("gain")
    )
    return spans.join(errors, "block", "left").select(
        "block", "train_rows", "test_rows", "start_time", "mae", "rmse", "naive_mae",
        F.coalesce("gain", F.lit(0.0)).alias("total_profit"),
    )


def walk_forward_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well next-minute BTC forecasts hold up over four later stretches."""
    return walk_forward(series.later_close(training_from(spark, tables_dir)))


def fit_symbols(bars: DataFrame, models_path: str, companion: str = "BTCUSDT", fraction: float = 0.8) -> DataFrame:
    """A next-minute close model for every symbol but ``companion``, which
    takes the second place of the pair, and its errors on later rows against
    predicting no change.

    All symbols are fitted in one pass; the weights are written to
    ``models_path``.  Symbols without both training and test rows are left out.
    """
    clean = bar_ops.clean_bars(bars, ["close", "volume"])
    own = clean.where((F.col("symbol") != companion) & F.col("open_time").isNotNull()).withColumnsRenamed({"close": "BTC_close", "volume": "BTC_volume"})
    other = clean.where(F.col("symbol") == companion).select("open_time", F.col("close").alias("ETH_close"), F.col("volume").alias("ETH_volume"))
    pairs = own.join(other, "open_time").withColumn("time_numeric", epoch_seconds("open_time"))
    rows = series.pair_lags(bar_ops.pair_features(pairs, keys=["symbol"]), keys=["symbol"]).na.drop(subset=series.PAIR_LAG_COLUMNS)
    split = materialize(chronological_split(
        series.later_close(rows, keys=["symbol"]), keys=["symbol"], order=["time_numeric"], time_col=F.col("time_numeric") * 1000,
        width=DAY_MS, fraction=fraction,
    ), "symbol-rows")
    fitted = group_weights(group_factors(split.where("split = 'train'"), "symbol", FEATURES, "label"), FEATURES)
    named = fitted.select("symbol", F.col("rows").alias("train_rows"), F.lit(companion).alias("companion"), F.lit(["intercept", *FEATURES]).alias("features"), "weights")
    named.write.parquet(models_path)
    models = bars.sparkSession.read.schema(named.schema).parquet(models_path)
    tested = split.where("split = 'test'").join(models, "symbol").withColumn("prediction", weighted("weights", FEATURES))
    gain = F.when(F.col("prediction") > F.col("BTC_close"), F.col("label") - F.col("BTC_close"))
    return tested.groupBy("symbol").agg(
        F.first("train_rows").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"), F.avg(F.abs(F.col("BTC_close") - F.col("label"))).alias("naive_mae"),
        F.coalesce(F.sum(gain), F.lit(0.0)).alias("total_profit"),
    )


def symbol_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a next-minute model of a symbol beats predicting no change."""
    return fit_symbols(read_table(spark, tables_dir, "kline_bars"), fresh_path(spark, "symbol-models"))


# -- request scoring -------------------------------------------------------------

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_requests(requests: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Binds each request body's features by name.

    The body is parsed once into a map from feature name to JSON value.
    error is null for a valid request, else 'malformed' (not JSON or no
    features object), 'missing_feature' (a name absent; names match
    case-sensitively, extra names are ignored) or 'bad_value' (a value null
    or not a JSON number).  Feature columns hold the values, 0.0 where the
    request is invalid (its prediction is discarded).
    """
    parsed = requests.withColumn("_body", F.when(is_json("body"), F.try_parse_json("body"))).withColumn(
        "_features", F.try_variant_get("_body", "$.features", "map<string,variant>")
    )
    values = parsed.withColumn(
        "_values", F.array(*[F.try_element_at("_features", F.lit(f)) for f in features])
    )
    is_missing = F.exists("_values", lambda v: v.isNull())
    is_bad = F.exists(
        "_values",
        lambda v: F.is_variant_null(v) | ~F.schema_of_variant(v).rlike(_NUMERIC_VARIANT),
    )
    checked = values.withColumn(
        "error",
        F.when(F.col("_features").isNull(), F.lit("malformed"))
        .when(is_missing, F.lit("missing_feature"))
        .when(is_bad, F.lit("bad_value")),
    )
    bound = checked.select(
        *[c for c in checked.columns if not c.startswith("_")],
        *[
            F.when(
                F.col("error").isNull(), F.try_variant_get(F.col("_values")[i], "$", "double")
            ).otherwise(F.lit(0.0)).alias(f)
            for i, f in enumerate(features)
        ],
    )
    return bound


def score_requests(requests: DataFrame, model_path: str) -> DataFrame:
    """One row per request_id (its earliest arrival and client), scored with
    the saved model loaded once; invalid requests get an error and a null
    prediction."""
    first = requests.groupBy("request_id").agg(
        F.min(F.struct("received_at", "client", "body")).alias("_r")
    ).select("request_id", "_r.received_at", "_r.client", "_r.body")
    return answer_requests(model_ops.load_model(model_path), first)


def answer_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Every request with the model's prediction or an error; works on tables
    and on streams."""
    scored = model_ops.predict(model_ops.keeping_all_rows(model), parse_requests(requests))
    return scored.select(
        "request_id", "received_at", "client",
        F.when(F.col("error").isNull(), F.col("prediction")).alias("BTC_close_prediction"),
        "error",
    )


def request_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains and saves the close-price model from the landed candles,
    scores the queued requests with the saved copy and writes the results,
    one row per request_id, reading them back from the written table."""
    path = fresh_path(spark, "close-model")
    model_ops.save_model(fit_on_train(training_from(spark, tables_dir)), path)
    scored = score_requests(read_table(spark, tables_dir, "predict_requests"), path)
    results = f"{path}_scored_requests"
    scored.write.mode("overwrite").parquet(results)
    return spark.read.schema(scored.schema).parquet(results)


AUDITED = ["ETH_close", "BTC_lag_1", "BTC_lag_3", "ETH_lag_1", "ETH_lag_3"]
HISTORY_VALUES = ["time_numeric", "BTC_close", "ETH_close", "BTC_lag_1", "BTC_lag_3", "ETH_lag_1", "ETH_lag_3"]


def audit_requests(requests: DataFrame, minutes: DataFrame) -> DataFrame:
    """Per request and arrival the closes and lags of the latest minute that
    had ended by then, and ``max_deviation``: by how much, at most, a price in
    the request is off them.  It is null for requests that get an error and
    where the history lacks a price.

    ``minutes`` are the complete pair minutes (``time_numeric``, closes).
    """

    def lags(frame: DataFrame, window) -> DataFrame:
        return frame.withColumns({f"{a}_lag_{n}": F.lag(f"{a}_close", n).over(window) for a in PAIR for n in (1, 3)})

    history = series_window(
        minutes, keys=[], order=["time_numeric"], time_col="time_numeric", width=DAY_MS // 1000, compute=lags, back=3
    ).withColumn("at", (F.col("time_numeric") + 60) * 1_000_000)
    sent = parse_requests(requests.dropDuplicates(["request_id", "received_at"])).select(
        "request_id", "received_at", "client", "error", F.struct(*AUDITED).alias("sent"), F.unix_micros("received_at").alias("at")
    )
    found = latest_as_of(sent, history, time_col="at", values=HISTORY_VALUES, width=HOUR_MS * 1000)
    usable = reduce(and_, [F.coalesce(F.col(c) > 0, F.lit(False)) for c in AUDITED], F.col("error").isNull())
    off = F.greatest(*[F.abs(F.col("sent")[c] - F.col(c)) / F.col(c) for c in AUDITED])
    return found.select("request_id", "received_at", "client", *HISTORY_VALUES, F.when(usable, F.round(off, 6)).alias("max_deviation"))


def request_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the prices in each scoring request are from the candle history
    at its arrival, to find clients that send stale or shifted features."""
    return audit_requests(read_table(spark, tables_dir, "predict_requests"), complete_pair_minutes(spark, tables_dir))


# -- direction forest ----------------------------------------------------------------

def direction_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest predictions of each trade's up label from time and previous price."""
    labels = materialize(labelled_trades(read_table(spark, tables_dir, "trade_history")))
    return model_ops.direction_forest(labels).select(
        "trade_id", "symbol", "label", "prediction", "probability_up"
    )


def direction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: rows, up labels, exit sells, confusion counts and metrics
    of the forest scored on its own training rows."""
    labels = materialize(labelled_trades(read_table(spark, tables_dir, "trade_history")))
    scored = model_ops.direction_forest(labels).withColumn(
        "_sell", exit_signal("price", "prev_price") == "SELL"
    )
    extra = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if("_sell").alias("sells"),
    ]
    counts = classification_metrics(confusion_counts(scored, keys=["symbol"], extra=extra))
    return counts.select(
        "symbol", "rows", "positives", "sells", "tp", "tn", "fp", "fn",
        "accuracy", "precision", "recall", "f1",
    )


def direction_holdout(spark: SparkSession, tables_dir: str, fraction: float = 0.8) -> DataFrame:
    """Held-out quality of the direction forest per symbol.

    Each symbol's labelled trades are split in (time, trade id) order: the
    earliest ``floor(fraction * n)`` train, the rest test.  One forest is
    fitted on all symbols' training rows and scored on the test rows only,
    so the counts and metrics measure prediction of unseen later trades.
    """
    labels = labelled_trades(read_table(spark, tables_dir, "trade_history"))
    rows = materialize(
        chronological_split(
            labels, keys=["symbol"], order=["time", "trade_id"],
            time_col=F.unix_millis("time"), width=HOUR_MS, fraction=fraction,
        )
    )
    train = rows.where(F.col("split") == "train")
    model = model_ops.fit_direction_forest(train)
    tested = model_ops.score_direction(model, rows.where(F.col("split") == "test"))
    scored = tested.unionByName(train, allowMissingColumns=True).withColumn(
        "_test", F.col("split") == "test"
    )
    test_lab = F.when(F.col("_test"), F.col("label"))
    test_pred = F.when(F.col("_test"), F.col("prediction"))
    counts = scored.groupBy("symbol").agg(
        F.count_if(~F.col("_test")).alias("train_rows"),
        F.count_if("_test").alias("rows"),
        F.count_if(F.col("_test") & (F.col("label") == 1)).alias("positives"),
        F.count_if((test_lab == 1) & (test_pred == 1)).alias("tp"),
        F.count_if((test_lab == 0) & (test_pred == 0)).alias("tn"),
        F.count_if((test_lab == 0) & (test_pred == 1)).alias("fp"),
        F.count_if((test_lab == 1) & (test_pred == 0)).alias("fn"),
    )
    return classification_metrics(counts).select(
        "symbol", "train_rows", "rows", "positives", "tp", "tn", "fp", "fn",
        "accuracy", "precision", "recall", "f1",
    )
