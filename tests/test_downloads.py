"""Raw downloads, made up for the tests, against a plain import bar by bar."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tickline.plans import candles, downloads
from tickline.plans.candles import CANDLE_TABLE
from tickline.session import fresh_path
from tickline.sources.sinks import read_partitions

START = 1_772_323_200_000


def bar(minute, close, length=12):
    start = START + 60_000 * minute
    return [start, "1.0", "9.0", "0.5", str(close), "7", start + 59_999, "3", 4, "1", "2", "0"][:length]


BODIES = [
    ("A", 1, [bar(0, 1), bar(1, 2), bar(2, 3, 11)]),
    ("A", 2, [bar(1, 2), bar(2, 4), bar(3, 5)]),
    ("A", 3, [bar(1, 8), bar(3, 5), [], bar(1440, "NaN")]),
    ("B", 2, [bar(1, 2) + ["more"]]),
    ("B", 3, []),
    ("B", 4, "not a list"),
]


def landed(hour):
    return dt.datetime(2026, 3, 1, hour)


def raw(spark, bodies):
    rows = [(symbol, landed(hour), body if isinstance(body, str) else json.dumps(body)) for symbol, hour, body in bodies]
    return spark.createDataFrame(rows, "symbol string, landed_at timestamp, body string")


@pytest.mark.parametrize("steps", [[BODIES], [BODIES[:1], BODIES[1:], BODIES[:2]], [[b] for b in BODIES] + [BODIES]])
def test_each_download_is_merged_and_logged(spark, steps):
    """All at once, one by one, and some of them again."""
    table = fresh_path(spark, "raw")
    for bodies in steps:
        downloads.import_downloads(spark, raw(spark, bodies), table)
    log = {(r.symbol, r.landed_at.hour): tuple(r)[2:] for r in downloads.read_import_log(spark, table).collect()}
    assert log == {
        ("A", 1): (3, 1, 2, 0, 0), ("A", 2): (3, 0, 2, 0, 1), ("A", 3): (4, 1, 1, 1, 1), ("B", 2): (1, 1, 0, 0, 0), ("B", 4): (1, 1, 0, 0, 0),
    }
    stored = {(r.symbol, int(r.timestamp.replace(tzinfo=dt.timezone.utc).timestamp() * 1000 - START) // 60_000): r.close for r in read_partitions(spark, table, CANDLE_TABLE).collect()}
    assert stored == {("A", 0): 1.0, ("A", 1): 8.0, ("A", 2): 4.0, ("A", 3): 5.0, ("A", 1440): None}
    damaged = read_partitions(spark, f"{table}_damaged", downloads.DAMAGED_BARS).collect()
    assert sorted((r.symbol, r.landed_at.hour, r.position) for r in damaged) == [("A", 1, 2), ("A", 3, 2), ("B", 2, 0), ("B", 4, 0)]
    assert {r.bar for r in damaged if r.symbol == "B" and r.landed_at.hour == 4} == {'["not a list"]'}


def test_bars_are_parsed_once(spark, monkeypatch):
    """Telling what a download brings and merging it read the same typed bars."""
    typed, parse = [], candles.candle_table
    for module in (candles, downloads):
        monkeypatch.setattr(module, "candle_table", lambda bars: typed.append(bars) or parse(bars))
    downloads.import_downloads(spark, raw(spark, BODIES), fresh_path(spark, "once"))
    assert len(typed) == 1


def test_downloads_without_a_symbol_and_repeated_ones(spark):
    table = fresh_path(spark, "odd")
    downloads.import_downloads(spark, raw(spark, [(None, 1, [bar(0, 1), bar(1, 2, 11)]), ("A", 1, [bar(0, 1)]), ("A", 1, [bar(0, 1)])]), table)
    log = {r.symbol: tuple(r)[2:] for r in downloads.read_import_log(spark, table).collect()}
    assert log == {None: (2, 1, 0, 0, 0), "A": (2, 0, 1, 0, 1)}
    assert sorted((str(r.symbol), r.close) for r in read_partitions(spark, table, CANDLE_TABLE).collect()) == [("A", 1.0), ("None", 1.0)]
