"""Issued signals against a replay of the live table, message by message."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tickline.plans import models, revisions
from tickline.plans.features import training_from
from tickline.schemas import FEATURES, PAIR
from tickline.session import fresh_path
from tickline.sources.landed import read_table
from tickline.streaming import feed as feed_ops

BARS = "msg_id long, received_at timestamp, symbol string, open_time long, open double, high double, low double, close double, volume double"


def _features(table, minute):
    """The minute's closes and volumes and its three earlier complete minutes."""
    whole = lambda m: all(table[m].get(a, (None,))[0] is not None for a in PAIR)
    if not whole(minute):
        return None
    earlier = []
    for m in sorted((m for m in table if m < minute), reverse=True):
        if whole(m):
            earlier.append(m)
            if len(earlier) == 3:
                break
    closes = lambda a: [table[m][a][0] for m in earlier] + [None] * (3 - len(earlier))
    return [*table[minute]["BTC"], *table[minute]["ETH"], *closes("BTC"), *closes("ETH")]


def _replay(bars):
    """Per minute when it was issued and its features then; and the last table."""
    table, issued, assets = {}, {}, {symbol: a for a, symbol in PAIR.items()}
    for r in sorted(set(bars), key=lambda r: (r.received_at, r.msg_id)):
        table.setdefault(r.open_time, {})[assets[r.symbol]] = (r.close, r.volume)
        if r.open_time not in issued and (found := _features(table, r.open_time)):
            issued[r.open_time] = (r.received_at, found)
    return issued, table


def test_minutes_as_known_when_issued(spark):
    """Bars made up for the test: late, revised and unreadable ones, over days
    that arrive out of order, with one day long before all others."""
    dice = random.Random(3)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for msg in range(900):
        day, minute = dice.choice([0, 40, 41, 42, 43, 44, 45, 46]), dice.randint(0, 12)
        due = {0: 500, 43: 700}.get(day, 60 * (day - 40))  # one day comes last of all
        at = start + dt.timedelta(seconds=due + 4 * minute + dice.choice([0, 0, 1, 3, 200]))
        close = None if dice.random() < 0.1 else float(dice.randint(90, 110))
        rows.append((msg, at, dice.choice(list(PAIR.values())), (day * 1440 + minute) * 60_000, 1.0, 1.0, 1.0, close, float(dice.randint(1, 3))))
    bars = spark.createDataFrame(rows + rows[:20], BARS)
    issued, _ = _replay(bars.collect())
    got = revisions.issued_minutes(revisions.minute_states(bars)).collect()
    assert {r.open_time: (r.received_at, list(r)[2:]) for r in got} == issued
    assert len(got) == len(issued) > 50
    assert revisions.issued_minutes(revisions.minute_states(bars.where("false"))).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_signals_equal_a_replay_of_the_feed(spark, data_root, size):
    """The feed is captured in three runs."""
    tables = f"{data_root}/{size}"
    feed, base = read_table(spark, tables, "kline_feed"), fresh_path(spark, "parts")
    for part in (1, 0, 2):
        feed.where(F.col("msg_id") % 3 == part).write.mode("append").parquet(f"{base}/kline_feed.parquet")
        revisions.capture_bars(spark, base, base)
    bars = spark.read.parquet(f"{base}/bars")
    model = models.fit_on_train(training_from(spark, tables))
    got = {r.time_numeric: r for r in revisions.revised_signals(model, bars).collect()}

    weights = {r.feature: r.raw_weight for r in models.model_coefficients(spark, tables).collect()}
    issued, table = _replay(feed_ops.closed_bars(feed, list(PAIR.values())).collect())

    def answer(found):
        if found is None or None in found or 0 in (found[2], found[4], found[7]):
            return None, None
        btc, btc_volume, eth, eth_volume, b1, b2, b3, e1, e2, e3 = found
        values = dict(zip(FEATURES, [
            btc / eth, btc / b1 - 1, max(btc, b1, b2) - min(btc, b1, b2), btc_volume,
            eth, eth / e1 - 1, max(eth, e1, e2) - min(eth, e1, e2), eth_volume, b1, b3, e1, e3,
        ]))
        price = weights["intercept"] + sum(weights[f] * values[f] for f in FEATURES)
        return pytest.approx(price, rel=1e-7), price > btc

    assert got.keys() == {m // 1000 for m in issued}
    unclear = 0  # predictions so close to the price that rounding decides
    for minute, (at, found) in issued.items():
        r, (first, buy), (last, buy_now) = got[minute // 1000], answer(found), answer(_features(table, minute))
        assert (r.issued_at, r.issued_prediction, r.final_prediction) == (at, first, last)
        unclear += (r.issued_signal, r.final_signal) != (buy, buy_now)
        assert r.changed == (r.issued_signal != r.final_signal)
    assert unclear <= len(issued) / 100
