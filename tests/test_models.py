"""Model jobs checked against brute-force recomputation: numpy least squares
for the close-price model, pandas confusion counts for the direction
report, and exact round trips for saved models and JSON payloads."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickline.plans import features, models, trades
from tickline.schemas import FEATURES, LABEL
from tickline.session import fresh_path
from tickline.operators import bars as bar_ops
from tickline.operators import models as model_ops
from tickline.operators import series
from tickline.operators.least_squares import group_factors, group_weights
from tickline.sources.landed import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def training(spark, tables):
    rows = features.training_table(spark, tables).toPandas()
    return rows.sort_values("time_numeric").reset_index(drop=True)


def _design(frame: pd.DataFrame) -> np.ndarray:
    x = frame[FEATURES].to_numpy(dtype=float)
    return np.hstack([np.ones((len(x), 1)), x])


@pytest.fixture(scope="module")
def numpy_coef(training):
    train = training[training["split"] == "train"]
    coef, *_ = np.linalg.lstsq(_design(train), train[LABEL].to_numpy(dtype=float), rcond=None)
    return coef


def _close(a, b, scale):
    return np.max(np.abs(np.asarray(a) - np.asarray(b))) <= 1e-6 * scale


def test_linear_fit_equals_numpy_least_squares(spark, tables, training, numpy_coef):
    got = models.linear_fit(spark, tables).toPandas().sort_values("time_numeric")
    train = training[training["split"] == "train"]
    assert list(got["time_numeric"]) == list(train["time_numeric"])
    expected = _design(train) @ numpy_coef
    assert _close(got["prediction"], expected, train[LABEL].abs().max())


def test_least_squares_residuals_sum_to_zero(spark, tables, training):
    got = models.linear_fit(spark, tables).toPandas()
    residual = (got["BTC_close"] - got["prediction"]).sum()
    assert abs(residual) <= 1e-6 * got["BTC_close"].abs().sum()


def test_loading_a_missing_model_raises(spark):
    with pytest.raises(Exception):
        model_ops.load_model(fresh_path(spark, "never-saved"))


def test_linear_predict_scores_test_rows_with_the_training_fit(spark, tables, training, numpy_coef):
    got = models.linear_predict(spark, tables).toPandas().sort_values("time_numeric")
    test = training[training["split"] == "test"]
    assert list(got["time_numeric"]) == list(test["time_numeric"])
    assert np.array_equal(got["BTC_close"].to_numpy(), test[LABEL].to_numpy())
    assert _close(got["prediction"], _design(test) @ numpy_coef, test[LABEL].abs().max())


def test_model_roundtrip_predicts_identically(spark, tables, training):
    got = models.model_roundtrip(spark, tables).toPandas()
    assert len(got) == len(training)
    assert (got["prediction_before"] == got["prediction_after"]).all()


def test_raw_weights_reproduce_the_model(spark, tables, training):
    table = models.model_coefficients(spark, tables).toPandas().sort_values("position")
    assert list(table["feature"]) == FEATURES + ["intercept"]
    raw = table["raw_weight"].to_numpy()
    by_hand = training[FEATURES].to_numpy(dtype=float) @ raw[:-1] + raw[-1]
    model = models.fit_on_train(features.training_from(spark, tables))
    scored = model_ops.predict(model, features.training_from(spark, tables)).toPandas()
    scored = scored.sort_values("time_numeric")
    assert _close(by_hand, scored["prediction"], training[LABEL].abs().max())


def test_feature_payload_round_trips_exactly(spark, tables, training):
    payloads = features.feature_payload(spark, tables).toPandas().sort_values("time_numeric")
    assert list(payloads["time_numeric"]) == list(training["time_numeric"])
    for body, (_, row) in zip(payloads["payload"], training.iterrows()):
        decoded = json.loads(body)["features"]
        assert list(decoded) == FEATURES
        assert [decoded[f] for f in FEATURES] == [row[f] for f in FEATURES]


def test_request_scoring_binds_by_name_and_reports_errors(spark, tables, training):
    model = models.fit_on_train(features.training_from(spark, tables))
    path = fresh_path(spark, "request-model")
    model_ops.save_model(model, path)
    row = training.iloc[-1]
    values = {f: float(row[f]) for f in FEATURES}
    shuffled = dict(reversed(list(values.items())))
    # Made-up request queue: valid, reordered, missing, non-numeric, broken JSON
    # and a repeated request id whose later copy must be ignored.
    bodies = [
        ("a", json.dumps({"features": values})),
        ("b", json.dumps({"features": {**shuffled, "extra": 1}})),
        ("c", json.dumps({"features": {k: v for k, v in values.items() if k != "ETH_close"}})),
        ("d", json.dumps({"features": {**values, "BTC_volume": "high"}})),
        ("e", "{not json"),
        ("a", json.dumps({"features": {**values, "ETH_close": 0.0}})),
    ]
    requests = spark.createDataFrame(
        [(rid, f"client-{i}", body, dt.datetime(2026, 1, 1) + dt.timedelta(seconds=i))
         for i, (rid, body) in enumerate(bodies)],
        "request_id string, client string, body string, received_at timestamp",
    )
    got = {r["request_id"]: r for r in models.score_requests(requests, path).collect()}
    expected = model_ops.predict(
        model, spark.createDataFrame([tuple(values[f] for f in FEATURES)], FEATURES)
    ).first()["prediction"]
    assert set(got) == {"a", "b", "c", "d", "e"}
    assert got["a"]["client"] == "client-0"
    assert got["a"]["BTC_close_prediction"] == pytest.approx(expected, rel=1e-12)
    assert got["b"]["BTC_close_prediction"] == pytest.approx(expected, rel=1e-12)
    assert got["a"]["error"] is None and got["b"]["error"] is None
    assert (got["c"]["error"], got["d"]["error"], got["e"]["error"]) == (
        "missing_feature", "bad_value", "malformed"
    )
    assert all(got[k]["BTC_close_prediction"] is None for k in "cde")


def test_direction_report_counts_the_forest_rows(spark, tables):
    labels = spark.read.parquet(f"{tables}/trade_history.parquet").dropDuplicates(["trade_id"])
    forest = models.direction_forest(spark, tables).toPandas()
    assert forest["trade_id"].is_unique
    assert set(forest["prediction"]) <= {0, 1}
    assert ((forest["probability_up"] > 0.5) == (forest["prediction"] == 1)).all()
    value = F.col("price").try_cast("double")
    readable = labels.where(value.isNotNull() & ~F.isnan(value))
    per_symbol = readable.groupBy("symbol").count().toPandas().set_index("symbol")["count"]
    report = models.direction_report(spark, tables).toPandas().set_index("symbol")
    for symbol, rows in forest.groupby("symbol"):
        got = report.loc[symbol]
        lab, pred = rows["label"], rows["prediction"]
        assert got["rows"] == len(rows) == per_symbol[symbol] - 1
        assert got["positives"] == (lab == 1).sum()
        assert (got["tp"], got["tn"], got["fp"], got["fn"]) == (
            ((lab == 1) & (pred == 1)).sum(), ((lab == 0) & (pred == 0)).sum(),
            ((lab == 0) & (pred == 1)).sum(), ((lab == 1) & (pred == 0)).sum(),
        )
        assert got["accuracy"] == pytest.approx((lab == pred).mean())


def test_direction_holdout_scores_only_the_later_trades(spark, tables):
    labelled = trades.direction_label(spark, tables).toPandas()
    labelled = labelled.sort_values(["symbol", "time", "trade_id"])
    report = models.direction_holdout(spark, tables).toPandas().set_index("symbol")
    assert set(report.index) == set(labelled["symbol"])
    for symbol, rows in labelled.groupby("symbol"):
        got = report.loc[symbol]
        cut = int(np.floor(0.8 * len(rows)))
        later = rows.iloc[cut:]
        assert (got["train_rows"], got["rows"]) == (cut, len(later))
        assert got["positives"] == (later["label"] == 1).sum()
        assert got["tp"] + got["fn"] == got["positives"]
        assert got["tp"] + got["tn"] + got["fp"] + got["fn"] == got["rows"]
        if got["rows"]:
            assert got["accuracy"] == pytest.approx((got["tp"] + got["tn"]) / got["rows"])


def test_walk_forward_without_history(spark, training):
    """No rows give no blocks; two rows leave the second with one row to fit on."""
    rows = spark.createDataFrame(training.assign(label=1.0)[["time_numeric", "label", LABEL, *FEATURES]].head(2))
    assert models.walk_forward(rows.where("false")).count() == 0
    assert [(r.block, r.train_rows, r.test_rows) for r in models.walk_forward(rows).sort("block").collect()] == [(3, None, 1), (5, 1, 1)]


def test_symbol_forecasts_equal_numpy_fits(spark, tables):
    """Each symbol in BTC's place, BTC in ETH's, by the pair jobs' own steps."""
    bars = read_table(spark, tables, "kline_bars")
    got = models.symbol_forecasts(spark, tables).toPandas().set_index("symbol")
    symbols = {r.symbol for r in bars.select("symbol").distinct().collect()} - {"BTCUSDT"}
    assert set(got.index) <= symbols and "ETHUSDT" in got.index
    for symbol in sorted(symbols)[:3] + ["ETHUSDT"]:
        pair = {"BTC": symbol, "ETH": "BTCUSDT"}
        rows = series.training_rows(bar_ops.historical_features(bars, pair)).toPandas().sort_values("time_numeric")
        rows = rows.assign(label=rows[LABEL].shift(-1)).iloc[:-1]
        cut = int(0.8 * len(rows))
        train, test = rows[:cut], rows[cut:]
        if not len(train) or not len(test):
            assert symbol not in got.index
            continue
        # Prices of symbols lie orders of magnitude apart, so the columns are scaled.
        middle, spread = train[FEATURES].mean(), train[FEATURES].std().replace(0, 1)
        scaled = lambda part: _design((part[FEATURES] - middle) / spread)
        coef, *_ = np.linalg.lstsq(scaled(train), train["label"].to_numpy(), rcond=None)
        forecast = scaled(test) @ coef
        moved = test["label"] - test[LABEL]
        expected = [cut, len(test), (forecast - test["label"]).abs().mean(), moved.abs().mean(), moved[forecast > test[LABEL]].sum()]
        assert np.allclose(got.loc[symbol].astype(float), expected, rtol=1e-5, atol=0), symbol


def test_factors_of_parts_add_up(spark):
    """Groups over many tasks, one with fewer rows than features, one null,
    and a feature that repeats another."""
    dice = np.random.default_rng(1)
    rows = [(g, float(a), float(b), float(2 * a), float(3 * a - b + 7)) for g, n in (("x", 400), ("y", 2), (None, 30)) for a, b in dice.normal(size=(n, 2))]
    table = spark.createDataFrame(rows + [("x", None, 1.0, 1.0, 1.0)], "g string, a double, b double, c double, label double").repartition(7)
    factors = group_factors(table, "g", ["a", "b", "c"], "label")
    found = {r.g: r for r in group_weights(factors, ["a", "b", "c"]).collect()}
    assert {g: r.rows for g, r in found.items()} == {"x": 400, "y": 2, None: 30}
    for g, a, b, c, label in rows:
        w = found[g].weights
        assert w[0] + w[1] * a + w[2] * b + w[3] * c == pytest.approx(label, abs=1e-9)
