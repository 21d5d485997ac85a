"""The feature table kept current run by run equals one built anew."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import bar_row
from tickline.operators import bars as bar_ops
from tickline.plans import refresh
from tickline.plans.features import FEATURE_TABLE
from tickline.schemas import KLINE_BARS
from tickline.session import fresh_path
from tickline.sources.sinks import read_partitions

START = 1_772_323_200_000 + 86_400_000 - 6 * 60_000  # six minutes before midnight


def landings(spark):
    """Made-up downloads of four hours: an open bar that is final later, a
    copy of it, a minute of one asset only, a late minute, and a price that
    turns unreadable, which removes rows."""
    hour = lambda h: dt.datetime(2026, 3, 2, h, 20, tzinfo=dt.timezone.utc)
    rows = []

    def land(h, minute, btc, eth):
        rows.extend(bar_row(s, START + 60_000 * minute, p, landed=hour(h)) for s, p in (("BTCUSDT", btc), ("ETHUSDT", eth)) if p is not None)

    for m in range(8):
        land(1, m, 100 + m * m, None if m == 5 else 10 + m)
    land(2, 7, 150, 17)
    for m in range(8, 12):
        land(2, m, 100 + m, 20 + m)
    rows.extend(rows[-2:])
    land(3, 5, 125, 15)
    land(4, 3, "NaN", 13)
    rows.append(bar_row("XRPUSDT", START, 1, landed=hour(9)))
    return spark.createDataFrame(rows, KLINE_BARS)


def expected(bars):
    """The log by building the whole table after each hour."""
    log, old = [], {}
    for h in (1, 2, 3, 4):
        start = dt.datetime(2026, 3, 2, h)
        rows = bar_ops.historical_features(bars.where(F.col("landed_at") < F.lit(start + dt.timedelta(hours=1)))).collect()
        new = {r.time_numeric: tuple(r) for r in rows}
        changed = sum(new[k] != old[k] for k in new.keys() & old.keys())
        log.append((start, len(new.keys() - old.keys()), changed, len(old.keys() - new.keys()), len(new)))
        old = new
    return log, old


@pytest.fixture(scope="module")
def bars(spark):
    return landings(spark)


def test_every_run_logs_what_it_changed(spark, bars):
    base = fresh_path(spark, "refresh")
    log, table = expected(bars)
    assert all(any(row[k] for row in log) for k in (1, 2, 3))
    for _ in range(2):  # replaying all downloads changes neither the table nor the log
        assert sorted(map(tuple, refresh.replay_downloads(spark, bars, base).collect())) == log
        stored = read_partitions(spark, f"{base}/features", FEATURE_TABLE).drop("date").collect()
        assert {r.time_numeric: tuple(r) for r in stored} == table and len(stored) == len(table)


def test_a_run_that_stopped_before_the_table_changed_is_repeated(spark, bars, monkeypatch):
    base, write = fresh_path(spark, "refresh"), refresh.write_partitions

    def stop(df, path, *more, **options):
        if path.endswith("/features"):
            raise RuntimeError("stopped")
        write(df, path, *more, **options)

    monkeypatch.setattr(refresh, "write_partitions", stop)
    with pytest.raises(RuntimeError):
        refresh.replay_downloads(spark, bars, base)
    monkeypatch.setattr(refresh, "write_partitions", write)
    assert sorted(map(tuple, refresh.replay_downloads(spark, bars, base).collect())) == expected(bars)[0]


@pytest.mark.parametrize("at_once", [1, 3])
def test_runs_taken_together_equal_single_ones(spark, bars, monkeypatch, at_once):
    """Also the table after each run, and after a stop before the bars were merged."""
    monkeypatch.setattr(refresh, "RUNS_AT_ONCE", at_once)
    base, merge = fresh_path(spark, "refresh"), refresh.merge_into

    def stop(*args, **options):
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh, "merge_into", stop)
    with pytest.raises(RuntimeError):
        refresh.replay_downloads(spark, bars, base)
    monkeypatch.setattr(refresh, "merge_into", merge)
    log, table = expected(bars)
    assert sorted(map(tuple, refresh.replay_downloads(spark, bars, base).collect())) == log
    for hour, *_, total in log:
        assert refresh.features_after(spark, base, hour).count() == total
    last = refresh.features_after(spark, base, log[-1][0]).drop("date").collect()
    assert {r.time_numeric: tuple(r) for r in last} == table


def test_waiting_downloads_are_taken_in_one_pass(spark, bars, monkeypatch):
    passes, run = [], refresh.refresh_runs
    monkeypatch.setattr(refresh, "refresh_runs", lambda s, landed, hours, base: passes.append(len(hours)) or run(s, landed, hours, base))
    refresh.replay_downloads(spark, bars, fresh_path(spark, "refresh"))
    assert passes == [4]
