"""Stateful streams checked against their batch definitions over the same
landed feed: the bounded replay must emit exactly the rows the batch form
computes over the whole feed."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import threading

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickline.operators import changes
from tickline.plans import features, live
from tickline.schemas import TABLES
from tickline.session import fresh_path
from tickline.sources.landed import read_table
from tickline.streaming import feed as feed_ops
from tickline.streaming import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_pair_align_stream_equals_first_copies_joined_in_batch(spark, tables):
    bars = feed_ops.closed_bars(read_table(spark, tables, "kline_feed"), ["BTCUSDT", "ETHUSDT"])
    first = bars.groupBy("symbol", "open_time").agg(
        F.min(F.struct("received_at", "msg_id", "close", "volume")).alias("f")
    )
    btc = first.where("symbol = 'BTCUSDT'").select("open_time", F.col("f.close").alias("bc"))
    eth = first.where("symbol = 'ETHUSDT'").select("open_time", F.col("f.close").alias("ec"))
    expected = btc.join(eth, "open_time")
    got = live.stream_pair_align(spark, tables).select(
        (F.col("time_numeric") * 1000).alias("open_time"), "BTC_close", "ETH_close"
    )
    assert got.count() == got.select("open_time").distinct().count()
    joined = expected.join(got, "open_time", "full")
    assert joined.where("BTC_close IS NULL OR bc IS NULL").count() == 0
    assert joined.where("bc != BTC_close OR ec != ETH_close").count() == 0
    assert expected.count() > 0


def test_history_stream_equals_batch_lags(spark, tables):
    got = live.stream_history(spark, tables)
    rows = live.batch_history(feed_ops.live_rows(read_table(spark, tables, "kline_feed")))
    expected = live._with_ratio(rows).select(*live.HISTORY_COLUMNS)
    assert got.count() == got.select("time_numeric").distinct().count()
    joined = expected.alias("b").join(got.alias("s"), "time_numeric", "full")
    assert joined.where("s.BTC_close IS NULL OR b.BTC_close IS NULL").count() == 0
    differs = " OR ".join(
        f"NOT (b.{c} <=> s.{c})" for c in live.HISTORY_COLUMNS if c != "time_numeric"
    )
    assert joined.where(differs).count() == 0
    assert expected.count() > 0


def test_live_signals_score_every_complete_minute_once(spark, tables):
    got = live.live_signals(spark, tables)
    rows = live.batch_history(feed_ops.live_rows(read_table(spark, tables, "kline_feed")))
    minutes = live._with_ratio(rows).where(F.col("BTC_ETH_ratio").isNotNull()).select("time_numeric")
    assert got.count() == got.select("time_numeric").distinct().count()
    assert got.select("time_numeric").exceptAll(minutes).count() == 0
    assert minutes.exceptAll(got.select("time_numeric")).count() == 0
    assert got.where("BTC_buy_sell_signal != (BTC_close_prediction > BTC_close)").count() == 0
    assert got.where("BTC_close_prediction IS NULL OR BTC_buy_sell_signal IS NULL").count() == 0


def _land_in_two_parts(spark, source: str, target: str):
    """Copies the candle feed into a folder of part files: half of the
    messages (by msg_id) first; returns a function that lands the rest."""
    feed = read_table(spark, source, "kline_feed")
    cut = feed.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY msg_id)").first()[0]
    folder = f"{target}/kline_feed.parquet"
    feed.where(F.col("msg_id") <= cut).write.mode("append").parquet(folder)
    return lambda: feed.where(F.col("msg_id") > cut).write.mode("append").parquet(folder)


def test_streams_resume_from_their_checkpoint_without_loss_or_repeats(spark, tables, scratch_dir):
    landed = tempfile.mkdtemp(dir=scratch_dir)
    land_rest = _land_in_two_parts(spark, tables, landed)
    runs = {name: (f"{landed}/{name}", f"{landed}/{name}-ck") for name in ("bars", "live", "late")}

    def run_all():
        jobs.stream_closed_bars(spark, landed, *runs["bars"])
        jobs.stream_live_table(spark, landed, *runs["live"])
        jobs.stream_late_bars(spark, landed, *runs["late"])

    run_all()
    land_rest()
    run_all()

    once = tempfile.mkdtemp(dir=scratch_dir)
    jobs.stream_closed_bars(spark, tables, f"{once}/bars", f"{once}/bars-ck")
    jobs.stream_live_table(spark, tables, f"{once}/live", f"{once}/live-ck")
    jobs.stream_late_bars(spark, tables, f"{once}/late", f"{once}/late-ck")

    resumed = spark.read.parquet(runs["bars"][0])
    assert resumed.count() == resumed.select("msg_id").distinct().count()
    assert resumed.exceptAll(spark.read.parquet(f"{once}/bars")).count() == 0
    assert spark.read.parquet(f"{once}/bars").exceptAll(resumed).count() == 0
    for name, read in (("live", jobs.read_live), ("late", jobs.read_late_bars)):
        a, b = read(spark, runs[name][0]), read(spark, f"{once}/{name}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feature_drift_equals_a_pandas_join_of_both_paths(spark, tables):
    live_rows = feed_ops.live_rows(read_table(spark, tables, "kline_feed")).toPandas()
    history = features.historical_features(spark, tables).toPandas()
    joined = live_rows.merge(history, on="time_numeric", suffixes=("_live", "_train"))
    joined["date"] = pd.to_datetime(joined["time_numeric"], unit="s").dt.date
    got = live.feature_drift(spark, tables).toPandas().set_index("date")
    assert sorted(got.index) == sorted(joined["date"].unique())
    for day, rows in joined.groupby("date"):
        row = got.loc[day]
        assert row["minutes"] == len(rows)
        for f in ("BTC_price_change", "BTC_volatility", "ETH_price_change", "ETH_volatility"):
            diff = (rows[f"{f}_live"] - rows[f"{f}_train"]).abs().mean()
            expected = [diff, rows[f"{f}_live"].mean(), rows[f"{f}_train"].mean()]
            actual = [row[f"{f}_abs_diff"], row[f"{f}_live_mean"], row[f"{f}_train_mean"]]
            for a, e in zip(actual, expected):
                assert (pd.isna(a) and pd.isna(e)) or a == pytest.approx(e, rel=1e-9, abs=1e-12)


def test_trade_capture_resumes_from_its_checkpoint(spark, tables, scratch_dir):
    landed = tempfile.mkdtemp(dir=scratch_dir)
    feed = read_table(spark, tables, "trade_feed")
    cut = feed.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY msg_id)").first()[0]
    folder = f"{landed}/trade_feed.parquet"
    out, ck = f"{landed}/ticks", f"{landed}/ticks-ck"
    feed.where(F.col("msg_id") <= cut).write.mode("append").parquet(folder)
    jobs.stream_trade_ticks(spark, landed, out, ck)
    feed.where(F.col("msg_id") > cut).write.mode("append").parquet(folder)
    jobs.stream_trade_ticks(spark, landed, out, ck)

    once = tempfile.mkdtemp(dir=scratch_dir)
    jobs.stream_trade_ticks(spark, tables, f"{once}/ticks", f"{once}/ticks-ck")
    resumed = jobs.read_trade_ticks(spark, out)
    single = jobs.read_trade_ticks(spark, f"{once}/ticks")
    assert resumed.count() == resumed.select("msg_id").distinct().count()
    assert resumed.exceptAll(single).count() == 0 and single.exceptAll(resumed).count() == 0
    assert single.count() > 0


def _bar(minute: int, symbol: str, close: float, arrival: int) -> tuple:
    """A closed-bar message, made up for the test."""
    start = 1_772_323_200_000 + minute * 60_000
    bar = {"t": start, "T": start + 59_999, "s": symbol, "i": "1m", "o": f"{close}", "c": f"{close}", "h": f"{close + 1}", "l": f"{close - 1}", "v": "5", "n": 1, "x": True, "q": "5"}
    payload = {"stream": f"{symbol.lower()}@kline_1m", "data": {"e": "kline", "E": start + 60_000, "s": symbol, "k": bar}}
    return arrival, dt.datetime.fromtimestamp(start / 1000 + 60 + arrival / 1e3, dt.timezone.utc), payload["stream"], json.dumps(payload)


def test_late_and_revised_bars_correct_history_over_micro_batches_and_a_restart(spark):
    """Three files land one after the other: minutes 0 to 9 without minute 4
    of one asset, then minutes 10 to 14, then the missing bar and a revision."""
    landed, base = fresh_path(spark, "bars"), fresh_path(spark, "history")
    pair = ("BTCUSDT", "ETHUSDT")
    parts = [
        [_bar(m, s, 100.0 + m + 50 * i, 10 * m + i) for m in range(10) for i, s in enumerate(pair) if (m, i) != (4, 1)],
        [_bar(m, s, 100.0 + m + 50 * i, 10 * m + i) for m in range(10, 15) for i, s in enumerate(pair)],
        [_bar(4, "ETHUSDT", 154.0, 900), _bar(7, "BTCUSDT", 99.0, 901)],
    ]
    for number, part in enumerate(parts):
        spark.createDataFrame(part, TABLES["kline_feed"]).coalesce(1).write.mode("append").parquet(f"{landed}/kline_feed.parquet")
        if number != 1:  # the second and third file arrive while the job is down
            live.run_history(spark, landed, base, max_files=1)
    expected = live._with_ratio(live.batch_history(feed_ops.live_rows(read_table(spark, landed, "kline_feed"))))
    rows = sorted(live.read_history(spark, base).collect())
    assert rows == sorted(expected.select(*live.HISTORY_COLUMNS).collect())
    assert len(rows) == 12


def test_a_bar_that_is_a_month_late_touches_four_minutes(spark, monkeypatch):
    """Forty days of minutes, five a day; then one bar of the first days comes again."""
    base = fresh_path(spark, "month")
    minutes = [1440 * day + m for day in range(40) for m in range(5)]
    feed = spark.createDataFrame([_bar(m, s, 100.0 + m % 7, i) for i, m in enumerate(minutes) for s in ("BTCUSDT", "ETHUSDT")], TABLES["kline_feed"])
    updates = feed_ops.live_updates(feed_ops.closed_bars(feed), {"BTC": "BTCUSDT", "ETH": "ETHUSDT"})
    jobs.upsert_live(spark, updates, base)
    at = 1_772_323_200_000 + (1440 * 3 + 3) * 60_000
    touched = spark.createDataFrame([(at, dt.date(2026, 3, 4))], "open_time long, date date")
    read = []
    monkeypatch.setattr(live, "dates_around", lambda *a: read.extend(changes.dates_around(*a)) or read)
    rows = sorted(live.touched_history(spark, base, touched).collect(), key=lambda r: r.time_numeric)
    assert [r.time_numeric for r in rows] == [1_772_323_200 + 60 * m for m in (4323, 4324, 5760, 5761)]
    assert all(r.BTC_lag_3 is not None for r in rows) and read == [dt.date(2026, 3, d) for d in (3, 4, 5)]


def test_timed_capture_stops_and_resumes_while_the_feed_grows(spark, tables):
    """A part of the feed lands before each of three sessions, one during the last."""
    landed, base = fresh_path(spark, "growing"), fresh_path(spark, "timed")
    feed = read_table(spark, tables, "trade_feed")
    land = lambda k: feed.where(F.col("msg_id") % 4 == k).coalesce(1).write.mode("append").parquet(f"{landed}/trade_feed.parquet")
    counts = []
    for session in range(3):
        land(session)
        if session == 2:
            late = threading.Timer(1.5, land, [3])
            late.start()
        counts.append(live.capture_for(spark, landed, base, seconds=4, every="500 milliseconds", max_files=1).count())
    late.join()
    ticks = live.capture_for(spark, landed, base, seconds=2, every="500 milliseconds")
    once = live.stream_trade_capture(spark, tables)
    assert 0 < counts[0] < counts[1] < counts[2]
    assert ticks.exceptAll(once).isEmpty() and once.exceptAll(ticks).isEmpty()
