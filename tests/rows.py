"""Small hand-built inputs with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tickline.schemas import FEED, KLINE_BARS, TRADE_HISTORY

BASE_SECONDS = 1740490740
BTC_CLOSES = [100, 102, 101, 105, 104, 110, 107, 113]
ETH_CLOSES = [10, 10, 20, 21, 26, 22, 20, 25]
PREDICTIONS = [101, 101, 103, 105, 106, 111, 100, 120]
PREDICTED_UP = [None, 1, 1, 1, 0, 0, 1, 1]
LANDED = dt.datetime(2025, 2, 26, tzinfo=dt.timezone.utc)


def bar_row(symbol, open_ms, close, low=None, high=None, volume="1", landed=LANDED):
    low = close if low is None else low
    high = close if high is None else high
    return (symbol, open_ms, str(close), str(high), str(low), str(close), volume,
            open_ms + 59_999, "0", 1, "0", "0", "0", landed)


def eight_bars(spark: SparkSession, count: int = 8):
    """Aligned BTCUSDT/ETHUSDT one-minute bars 0..count-1 with the closes
    above and volume 1."""
    rows = []
    for i in range(count):
        ms = (BASE_SECONDS + 60 * i) * 1000
        rows.append(bar_row("BTCUSDT", ms, BTC_CLOSES[i]))
        rows.append(bar_row("ETHUSDT", ms, ETH_CLOSES[i]))
    return spark.createDataFrame(rows, KLINE_BARS)


def bar_trades(spark: SparkSession):
    """The BTC closes as a trade sequence of one symbol."""
    rows = [
        (i, "BTCUSDT", str(p), "1", str(p), (BASE_SECONDS + 60 * i) * 1000, True, True)
        for i, p in enumerate(BTC_CLOSES)
    ]
    return spark.createDataFrame(rows, TRADE_HISTORY)


SAMPLE_TRADES = [
    (701, "BTCUSDT", "50000.00000000", "0.50000000", "25000.00000000", 1767323045006, True, True),
    (702, "BTCUSDT", "50000.00000000", "0.10000000", "5000.00000000", 1767323046007, True, True),
    (703, "BTCUSDT", "50000.00000000", "0.20000000", "10000.00000000", 1767323046007, True, True),
    (301, "ETHBTC", "0.05000000", "2.00000000", "0.10000000", 1767322800008, False, True),
    (302, "ETHBTC", "0.04000000", "1.00000000", "0.04000000", 1767322801009, False, True),
    (303, "ETHBTC", "0.04000000", "3.00000000", "0.12000000", 1767322901010, False, True),
]


def sample_trades(spark: SparkSession):
    return spark.createDataFrame(SAMPLE_TRADES, TRADE_HISTORY)


CANDLE_MESSAGE = (
    '{"data":{"s":"BTCUSDT","k":{"t":1740490740000,"c":"102","h":"105","l":"100",'
    '"v":"7.5","x":true}}}'
)


def feed(spark: SparkSession, payloads, start=dt.datetime(2025, 2, 25, 13, 40, tzinfo=dt.timezone.utc)):
    rows = [
        (i, start + dt.timedelta(seconds=i), None, p) for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, FEED)


def candle(symbol: str, open_ms: int, close, closed=True, low=None, high=None, volume="1") -> str:
    low = close if low is None else low
    high = close if high is None else high
    x = "true" if closed else "false"
    return (
        f'{{"stream":"{symbol.lower()}@kline_1m","data":{{"e":"kline","E":{open_ms + 60_000},'
        f'"s":"{symbol}","k":{{"t":{open_ms},"T":{open_ms + 59_999},"s":"{symbol}","i":"1m",'
        f'"o":"{close}","c":"{close}","h":"{high}","l":"{low}","v":"{volume}","n":1,"x":{x},'
        f'"q":"1"}}}}}}'
    )
