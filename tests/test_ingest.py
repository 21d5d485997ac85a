"""Downloads that overlap, whole-message checks and forests that do not
depend on how their rows are stored, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from rows import BASE_SECONDS
from tickline.functions.messages import decode_trade, is_json
from tickline.operators.models import direction_forest
from tickline.plans import candles, trades
from tickline.schemas import KLINE_BARS, TRADE_HISTORY
from tickline.session import fresh_path
from tickline.sources.sinks import read_partitions


def bars(spark, minutes, landed, close):
    value = {"symbol": "BTCUSDT", "landed_at": dt.datetime(2026, 1, landed), "number_of_trades": 1, "close": close}
    rows = []
    for m in minutes:
        ms = (BASE_SECONDS + 60 * m) * 1000
        rows.append(tuple({"open_time": ms, "close_time": ms + 59_999, **value}.get(f.name, "1.0") for f in KLINE_BARS.fields))
    return spark.createDataFrame(rows, KLINE_BARS)


def test_overlapping_candle_downloads_merge(spark):
    path = fresh_path(spark, "candles")
    candles.ingest_candles(spark, bars(spark, range(10), 2, "2.0"), path)
    candles.ingest_candles(spark, bars(spark, range(8, 15), 3, "3.0"), path)
    summary = candles.ingest_candles(spark, bars(spark, range(5, 9), 1, "none"), path)
    stored = read_partitions(spark, path, candles.CANDLE_TABLE).orderBy("timestamp").collect()
    assert [r.close for r in stored] == [2.0] * 8 + [3.0] * 7
    assert sum(r.bars for r in summary.collect()) == 15 and not sum(r.bars_with_bad_price for r in summary.collect())


def test_overlapping_trade_downloads_merge(spark):
    path = fresh_path(spark, "trades")

    def download(ids):
        rows = [(i, "BTCUSDT", "0.0" if i == 9 else "5.0", "1", "5", BASE_SECONDS * 1000 + i, True, True) for i in ids]
        trades.ingest_trades(spark, spark.createDataFrame(rows, TRADE_HISTORY), path, f"{path}_quarantine")

    download(range(10))
    download(range(8, 15))
    assert sorted(r.trade_id for r in read_partitions(spark, path, trades.TRADE_TABLE).collect()) == list(range(15))
    assert [r.trade_id for r in read_partitions(spark, f"{path}_quarantine", trades.TRADE_TABLE).collect()] == [9]


@pytest.mark.parametrize("text,whole", [
    ('{"e":"trade","t":1}', True), (' {"e":"trade","t":1} ', True), ('{"e":"trade","t":1} x', False), ('{"e":"trade","t":1}]', False),
    ('{"e":"trade","t":1}}', False), ('{"e":"trade","t":1},{}', False), ("", False), (None, False),
])
def test_text_after_a_message_makes_it_unreadable(spark, text, whole):
    row = spark.createDataFrame([(text,)], "p string").select(is_json("p").alias("json"), decode_trade("p")["event"].alias("event")).first()
    assert row.json == whole and row.event == ("trade" if whole else None)


def test_forest_does_not_depend_on_storage(spark):
    rows = spark.range(3000).selectExpr(
        "id trade_id", "id * 7 % 1000 time_numeric", "cast(id * 31 % 97 as double) prev_price", "cast(id * 13 % 29 > 14 as int) label"
    )
    found = [
        {r.trade_id: r.probability_up for r in direction_forest(rows.repartition(n), num_trees=5).collect()} for n in (2, 7)
    ]
    assert found[0] == found[1]
