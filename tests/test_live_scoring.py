"""Live scoring jobs checked against pandas and the exported weights."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickline.plans import live, models
from tickline.plans.features import training_from
from tickline.operators import models as model_ops
from tickline.schemas import FEATURES
from tickline.session import fresh_path
from tickline.sources.landed import read_table
from tickline.sources.sinks import read_partitions


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def weights(spark, tables):
    return {r.feature: r.raw_weight for r in models.model_coefficients(spark, tables).collect()}


def _predict(weights, values):
    return weights["intercept"] + sum(weights[f] * values[f] for f in FEATURES)


def test_serving_scores_use_later_closes(spark, tables, weights):
    rows = live.live_table_upsert(spark, tables).toPandas().dropna(subset=["BTC_close", "ETH_close"])
    rows = rows.sort_values("time_numeric").set_index("time_numeric")
    rows["BTC_ETH_ratio"] = rows["BTC_close"] / rows["ETH_close"]
    true = {}
    for a in ("BTC", "ETH"):
        close = rows[f"{a}_close"]
        rows[f"{a}_price_change"] = close / close.shift(1) - 1
        rows[f"{a}_volatility"] = close.rolling(3).max() - close.rolling(3).min()
        for n in (1, 3):
            rows[f"{a}_lag_{n}"] = close.shift(-n)
            true[f"{a}_lag_{n}"] = close.shift(n)
    expected = rows.dropna(subset=FEATURES)
    got = live.serving_signals(spark, tables).toPandas().sort_values("time_numeric").set_index("time_numeric")
    assert list(got.index) == list(expected.index)
    assert np.allclose(got["BTC_close_prediction"], _predict(weights, expected), rtol=1e-7)
    past = _predict(weights, rows.assign(**true)).loc[expected.index]
    assert np.allclose(got["live_prediction"].astype(float), past, rtol=1e-7, equal_nan=True)
    assert (got["BTC_buy_sell_signal"] == (got["BTC_close_prediction"] > got["BTC_close"])).all()


def _answer(weights, body):
    try:
        features = json.loads(body)["features"]
        assert isinstance(features, dict)
    except (ValueError, TypeError, KeyError, AssertionError):
        return None, "malformed"
    if not set(FEATURES) <= set(features):
        return None, "missing_feature"
    if any(type(features[f]) not in (int, float) for f in FEATURES):
        return None, "bad_value"
    return _predict(weights, features), None


def test_every_arrival_is_answered_once_over_a_restart(spark, tables, weights):
    """The landed requests arrive in two parts that overlap, with one more
    body, made up for the test, that has text after its object."""
    landed = spark.read.parquet(f"{tables}/predict_requests.parquet")
    spoilt = landed.orderBy("request_id").limit(1).withColumn("request_id", F.lit(-1).cast("long")).withColumn("body", F.concat("body", F.lit(" {}")))
    requests = landed.unionByName(spoilt)
    base = fresh_path(spark, "arrivals")
    model = fresh_path(spark, "model")
    model_ops.save_model(models.fit_on_train(training_from(spark, tables)), model)
    for part in ("request_id % 3 < 2", "request_id % 3 <> 0"):
        requests.where(part).write.mode("append").parquet(f"{base}/predict_requests.parquet")
        live.stream_answers(spark, base, model, f"{base}/answers", f"{base}/checkpoint", max_files=1)
    got = {
        (r.request_id, r.received_at): (r.answer.client, r.answer.BTC_close_prediction, r.answer.error)
        for r in read_partitions(spark, f"{base}/answers", live.ANSWERS).collect()
    }
    rows = requests.distinct().collect()
    assert read_partitions(spark, f"{base}/answers", live.ANSWERS).count() == len(got) == len({(r.request_id, r.received_at) for r in rows})
    for r in rows:
        price, error = _answer(weights, r.body)
        client, found, reason = got[r.request_id, r.received_at]
        assert (client, reason) == (r.client, error)
        assert found is None if price is None else found == pytest.approx(price, rel=1e-7)


def test_requests_are_parsed_a_few_times_only(spark, tables):
    """No filter on the features is pushed below the parser and copies it."""
    model = models.fit_on_train(training_from(spark, tables))
    requests = read_table(spark, tables, "predict_requests")
    parses = lambda scored: scored._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson")
    skipping = parses(model_ops.predict(model, models.parse_requests(requests)))
    assert parses(models.answer_requests(model, requests)) == 3 < skipping
