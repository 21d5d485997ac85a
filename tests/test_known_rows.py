"""Jobs on hand-built rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import (
    BASE_SECONDS, BTC_CLOSES, CANDLE_MESSAGE, ETH_CLOSES, PREDICTIONS,
    bar_trades, eight_bars, feed, sample_trades,
)
from tickline.functions.numbers import intrabar_change, pair_ratio, parse_decimal
from tickline.functions.times import epoch_seconds, iso_utc_text, parse_iso_timestamp
from tickline.operators import bars as bar_ops
from tickline.operators import series
from tickline.operators.models import direction_forest
from tickline.operators.signals import buy_signal, direction_labels, exit_signal, with_positions
from tickline.streaming import feed as feed_ops


def _by_time(rows):
    return {r["time_numeric"]: r for r in rows}


def test_feature_table_keeps_bars_two_to_seven(spark):
    got = _by_time(bar_ops.historical_features(eight_bars(spark)).collect())
    assert sorted(got) == [BASE_SECONDS + 60 * i for i in range(2, 8)]
    expected = {
        2: (-0.009804, 1.0, 2, 10, 5.05),
        3: (0.039604, 0.05, 4, 11, 5.0),
        4: (-0.009524, 0.238095, 4, 6, 4.0),
        5: (0.057692, -0.153846, 6, 5, 5.0),
        6: (-0.027273, -0.090909, 6, 6, 5.35),
        7: (0.056075, 0.25, 6, 5, 4.52),
    }
    for i, (bc, ec, br, er, ratio) in expected.items():
        row = got[BASE_SECONDS + 60 * i]
        assert row["BTC_price_change"] == pytest.approx(bc, abs=1e-6)
        assert row["ETH_price_change"] == pytest.approx(ec, abs=1e-6)
        assert row["BTC_volatility"] == pytest.approx(br)
        assert row["ETH_volatility"] == pytest.approx(er)
        assert row["BTC_ETH_ratio"] == pytest.approx(ratio)


def test_training_rows_lag_after_the_drop_and_split_in_time_order(spark):
    rows = _by_time(series.training_rows(bar_ops.historical_features(eight_bars(spark))).collect())
    t = [BASE_SECONDS + 60 * i for i in (5, 6, 7)]
    assert sorted(rows) == t
    assert [rows[x]["split"] for x in t] == ["train", "train", "test"]
    assert (rows[t[0]]["BTC_lag_1"], rows[t[0]]["BTC_lag_3"]) == (104, 101)
    assert (rows[t[1]]["ETH_lag_1"], rows[t[1]]["ETH_lag_3"]) == (22, 21)
    assert (rows[t[2]]["BTC_lag_1"], rows[t[2]]["BTC_lag_3"]) == (107, 104)


def _scored(spark):
    data = [
        ("m", BASE_SECONDS + 60 * i, float(BTC_CLOSES[i]), float(PREDICTIONS[i]))
        for i in range(8)
    ]
    return spark.createDataFrame(data, "model_version string, time_numeric bigint, close double, prediction double")


def test_signals_positions_and_profit(spark):
    signals = _scored(spark).withColumn("signal", buy_signal("prediction", "close"))
    rows = sorted(with_positions(signals).collect(), key=lambda r: r["time_numeric"])
    assert [r["signal"] for r in rows] == [True, False, True, False, True, True, False, True]
    assert [r["profit"] for r in rows] == [None, 2, 0, 4, 0, 6, -3, 0]
    assert [r["position"] for r in rows] == [0, 1, 0, 1, 0, 1, 1, 0]
    assert sum(r["profit"] for r in rows if r["profit"] is not None) == 9
    assert all(str(r["profit"]) != "-0.0" for r in rows)


def test_copies_of_trades_are_labelled_once(spark):
    trades = bar_trades(spark).select("trade_id", "symbol", "trade_time", parse_decimal("price").alias("price"))
    once = direction_labels(trades).orderBy("trade_id").collect()
    copied = trades.union(trades).union(trades.where("trade_id % 2 = 0"))
    assert direction_labels(copied).orderBy("trade_id").collect() == once


def test_forest_of_trades_that_never_rise(spark):
    falling = spark.range(1, 41).selectExpr("id AS trade_id", "id AS time_numeric", "100.0D - id AS prev_price", "0 AS label")
    scored = direction_forest(falling, num_trees=3).select("prediction", "probability_up").distinct().collect()
    assert [tuple(r) for r in scored] == [(0, 0.0)]


def test_true_lags_and_as_written_lags_on_bars_zero_to_three(spark):
    minutes = spark.createDataFrame(
        [(BASE_SECONDS + 60 * i, float(BTC_CLOSES[i]), float(ETH_CLOSES[i])) for i in range(4)],
        "time_numeric bigint, BTC_close double, ETH_close double",
    )
    history = series.history_enrich(minutes).collect()
    assert len(history) == 1 and history[0]["time_numeric"] == BASE_SECONDS + 180
    lags = [h["BTC_close"] for h in history[0]["history"]]
    assert (lags[0], lags[2]) == (101, 100)
    written = series.serving_lags(minutes).collect()
    assert len(written) == 1 and written[0]["time_numeric"] == BASE_SECONDS
    assert (written[0]["BTC_lag_1"], written[0]["BTC_lag_3"]) == (102, 105)


def test_one_candle_message_becomes_one_live_feature_row(spark):
    rows = feed_ops.bar_features(feed_ops.closed_bars(feed(spark, [CANDLE_MESSAGE]))).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["asset"] == "BTC" and r["time_iso"] == "2025-02-25T13:39:00+00:00"
    assert r["time_numeric"] == 1740490740 and r["close"] == 102 and r["volume"] == 7.5
    assert r["price_change"] == pytest.approx(0.02) and r["volatility"] == 5


def test_open_bars_and_broken_messages_give_no_closed_row(spark):
    # Made-up feed messages: an open bar, a truncated payload and an acknowledgement.
    payloads = [CANDLE_MESSAGE.replace('"x":true', '"x":false'), CANDLE_MESSAGE[:40],
                '{"result":null,"id":1}']
    assert feed_ops.closed_bars(feed(spark, payloads)).count() == 0
    reasons = feed_ops.validation_reason(feed(spark, payloads)).orderBy("msg_id").collect()
    assert [r["reason"] for r in reasons] == ["not_candle", "unparseable", "not_candle"]


def test_trade_times_convert_to_utc_milliseconds(spark):
    trades = sample_trades(spark)
    rows = trades.select(
        "symbol", F.timestamp_millis("trade_time").alias("time"), "trade_id"
    ).collect()
    first = {s: min(r["time"] for r in rows if r["symbol"] == s) for s in ("BTCUSDT", "ETHBTC")}
    assert first["BTCUSDT"] == dt.datetime(2026, 1, 2, 3, 4, 5, 6000)
    assert first["ETHBTC"] == dt.datetime(2026, 1, 2, 3, 0, 0, 8000)


def test_trades_sharing_a_millisecond_are_ordered_by_id(spark):
    trades = sample_trades(spark).select(
        "trade_id", "symbol", "trade_time", parse_decimal("price").alias("price")
    )
    labels = direction_labels(trades).where("symbol = 'BTCUSDT'").orderBy("trade_id").collect()
    assert [r["trade_id"] for r in labels] == [702, 703]


@pytest.mark.parametrize(
    "text,value",
    [("95105.83000000", 95105.83), (" 1.5 ", 1.5), ("\t2.5\n", 2.5), ("0.00000000", 0.0), ("1e3", 1000.0),
     ("", None), ("abc", None), ("NaN", None), ("Infinity", None), (None, None), ("1d", None)],
)
def test_decimal_text_parsing(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(parse_decimal("t").alias("v")).first()
    assert row["v"] == value


def test_guarded_ratios_are_null_not_infinite(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (2.0, 4.0)], "a double, b double")
    rows = df.select(pair_ratio("a", "b").alias("r"), intrabar_change("a", "b").alias("c")).collect()
    assert [r["r"] for r in rows] == [None, None, 0.5]
    assert [r["c"] for r in rows] == [None, None, -0.5]


def test_epoch_keys_floor_and_iso_text_round_trips(spark):
    df = spark.createDataFrame([(1772323260000,), (-1500,)], "ms bigint")
    rows = df.select(
        epoch_seconds("ms").alias("s"), iso_utc_text("ms").alias("iso"),
        parse_iso_timestamp(iso_utc_text("ms")).alias("back"),
    ).collect()
    assert rows[0]["s"] == 1772323260 and rows[0]["iso"] == "2026-03-01T00:01:00+00:00"
    assert rows[1]["s"] == -2
    assert rows[0]["back"] == dt.datetime(2026, 3, 1, 0, 1)


def test_iso_text_does_not_depend_on_the_session_time_zone(spark):
    df = spark.createDataFrame([(1772323260000,)], "ms bigint")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(iso_utc_text("ms")).first()[0] == "2026-03-01T00:01:00+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_latest_landing_wins_over_provisional_bar(spark):
    from rows import bar_row

    early = dt.datetime(2025, 2, 25, tzinfo=dt.timezone.utc)
    rows = [bar_row("BTCUSDT", 60_000, 5, landed=early), bar_row("BTCUSDT", 60_000, 7),
            bar_row("BTCUSDT", 60_000, 7)]
    from tickline.schemas import KLINE_BARS

    clean = bar_ops.clean_bars(spark.createDataFrame(rows, KLINE_BARS), ["close"]).collect()
    assert len(clean) == 1 and clean[0]["close"] == 7
