"""As-of lookups against a search through all rows."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from tickline.operators.lookup import first_after, latest_as_of
from tickline.plans import features, models
from tickline.sources.landed import read_table


def test_latest_row_at_any_time(spark):
    """A hot key, a null one, ties, long gaps, and events before all rows."""
    dice = random.Random(5)
    key = lambda: dice.choice(["hot"] * 6 + ["a", "b", None])
    points = [(key(), dice.choice([3, 50, 51, 52, 900, 4000]) + dice.randint(0, 9), float(dice.randint(0, 3))) for _ in range(120)]
    events = [(key(), dice.randint(0, 6000), i) for i in range(300)] + [("new", 5000, 300), ("hot", None, 301)]
    found = latest_as_of(
        spark.createDataFrame(events, "symbol string, at long, price long"), spark.createDataFrame(points, "symbol string, at long, value double"),
        time_col="at", values=["value"], width=100, keys=["symbol"],
    ).collect()
    assert len(found) == len(events)
    for r in found:
        before = [(at, value) for symbol, at, value in points if symbol == r.symbol and r.at is not None and at <= r.at]
        assert r.value == (max(before)[1] if before else None)


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_request_audit(spark, data_root, part):
    tables = f"{data_root}/{part}"
    minutes = sorted(map(tuple, features.complete_pair_minutes(spark, tables).collect()))
    requests = read_table(spark, tables, "predict_requests")
    errors = {(r.request_id, r.received_at): r.error for r in models.parse_requests(requests).select("request_id", "received_at", "error").collect()}
    rows = {(r.request_id, r.received_at): (r.client, r.body, r.us) for r in requests.withColumn("us", F.unix_micros("received_at")).collect()}
    found = models.request_audit(spark, tables).collect()
    assert len(found) == len(rows) and any(r.max_deviation is not None for r in found)
    for r in found:
        client, body, us = rows[r.request_id, r.received_at]
        ended = [m for m in minutes if (m[0] + 60) * 10**6 <= us]
        pick = lambda k, column: ended[-k][column] if len(ended) >= k else None
        history = [pick(1, 2), pick(2, 1), pick(4, 1), pick(2, 2), pick(4, 2)]
        assert (r.client, r.time_numeric, r.BTC_close) == (client, pick(1, 0), pick(1, 1))
        assert [r[c] for c in models.AUDITED] == history
        if errors[r.request_id, r.received_at] or not all(h is not None and h > 0 for h in history):
            assert r.max_deviation is None
        else:
            sent = json.loads(body)["features"]
            assert r.max_deviation == pytest.approx(max(abs(sent[c] - h) / h for c, h in zip(models.AUDITED, history)), abs=2e-6)


def test_next_row_after_any_time(spark):
    """Ties in time, equal times that don't count, and events after all rows."""
    dice = random.Random(6)
    points = [(dice.choice(["hot", "a"]), dice.choice([-40, 50, 900]) + dice.randint(0, 9), i, float(i)) for i in range(80)]
    events = [(dice.choice(["hot", "a", "b"]), dice.randint(-100, 1000)) for _ in range(200)]
    found = first_after(
        spark.createDataFrame(events, "symbol string, at long"), spark.createDataFrame(points, "symbol string, at long, id long, value double"),
        time_col="at", order="id", values=["value"], width=100, keys=["symbol"],
    ).collect()
    assert len(found) == len(events)
    for r in found:
        later = [(at, i, value) for symbol, at, i, value in points if symbol == r.symbol and at > r.at]
        assert r.value == (min(later)[2] if later else None)
