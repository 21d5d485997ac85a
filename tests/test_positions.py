"""Held positions against a plain walk over each model's minutes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickline.operators.signals import held_positions


def _walk(rows):
    out, entry = [], None
    for r in sorted(rows, key=lambda r: r.time_numeric):
        if entry is None:
            if r.signal:
                entry = r
        elif r.close > entry.close * 1.05 or r.close < entry.close * 0.98:
            reason = "take_profit" if r.close > entry.close else "stop_loss"
            out.append((entry.time_numeric, entry.close, r.time_numeric, r.close, reason, r.close - entry.close))
            entry = None
    return out + ([(entry.time_numeric, entry.close, None, None, None, None)] if entry else [])


def _check(signals, got):
    signals, got = signals.where("close > 0").collect(), got.collect()
    for model in {r.model_version for r in signals}:
        expected = _walk([r for r in signals if r.model_version == model])
        assert sorted(tuple(r)[1:] for r in got if r.model_version == model) == expected
    return got


def test_positions_open_and_close_by_the_exit_rule(spark):
    """Prices and signals made up for the test; the zero price is skipped."""
    prices = [100, 104, 106, 0, 103, 100, 101, 99, 200, 150]
    rows = [(m, 60 * i, float(p), i % 3 != 1) for m in ("a", "b") for i, p in enumerate(prices if m == "a" else prices[::-1])]
    signals = spark.createDataFrame(rows, "model_version string, time_numeric long, close double, signal boolean")
    found = _check(signals, held_positions(signals))
    assert {r.exit_reason for r in found} == {"take_profit", "stop_loss", None}
    assert held_positions(signals.where("false")).count() == 0


def test_days_of_one_model_are_walked_apart(spark):
    """Prices made up for the test: positions held over several days, walked
    in more than one task."""
    dice = np.random.default_rng(8)
    prices = 100 * np.exp(np.cumsum(dice.normal(scale=0.002, size=9000)))
    rows = [("a", 600 * i - 864000, float(p), bool(b)) for i, (p, b) in enumerate(zip(prices, dice.random(9000) < 0.05))]
    signals = spark.createDataFrame(rows, "model_version string, time_numeric long, close double, signal boolean")
    positions = held_positions(signals)
    found = _check(signals, positions)
    assert any(r.exit_time and r.exit_time // 86400 > r.entry_time // 86400 + 1 for r in found)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = held_positions(signals).select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks > 1
