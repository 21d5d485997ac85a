"""Explicit schemas of the landed tables and the feed messages, and the
fixed model feature order.

Every reader passes one of these schemas, so no job depends on schema
inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve close-price model features, in the order the model consumes
# them (training, live scoring and request scoring all use this order).
FEATURES = [
    "BTC_ETH_ratio",
    "BTC_price_change",
    "BTC_volatility",
    "BTC_volume",
    "ETH_close",
    "ETH_price_change",
    "ETH_volatility",
    "ETH_volume",
    "BTC_lag_1",
    "BTC_lag_3",
    "ETH_lag_1",
    "ETH_lag_3",
]

LABEL = "BTC_close"

# The pair the close-price model is built for: asset code -> pair symbol.
PAIR = {"BTC": "BTCUSDT", "ETH": "ETHUSDT"}

KLINE_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("open_time", T.LongType()),
        T.StructField("open", T.StringType()),
        T.StructField("high", T.StringType()),
        T.StructField("low", T.StringType()),
        T.StructField("close", T.StringType()),
        T.StructField("volume", T.StringType()),
        T.StructField("close_time", T.LongType()),
        T.StructField("quote_asset_volume", T.StringType()),
        T.StructField("number_of_trades", T.LongType()),
        T.StructField("taker_buy_base_asset_volume", T.StringType()),
        T.StructField("taker_buy_quote_asset_volume", T.StringType()),
        T.StructField("ignore", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

TRADE_HISTORY = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("qty", T.StringType()),
        T.StructField("quote_qty", T.StringType()),
        T.StructField("trade_time", T.LongType()),
        T.StructField("is_buyer_maker", T.BooleanType()),
        T.StructField("is_best_match", T.BooleanType()),
    ]
)

FEED = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("stream", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

PREDICT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

PREDICTION_LOG = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("time_numeric", T.LongType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("btc_close_prediction", T.DoubleType()),
    ]
)

DIRECTION_LOG = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("trade_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("predicted_up", T.IntegerType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

ASSET_MAP = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("base_asset", T.StringType()),
        T.StructField("quote_asset", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

TABLES = {
    "kline_bars": KLINE_BARS,
    "trade_history": TRADE_HISTORY,
    "kline_feed": FEED,
    "trade_feed": FEED,
    "predict_requests": PREDICT_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "direction_log": DIRECTION_LOG,
    "asset_map": ASSET_MAP,
}

# Candle feed message, limited to the fields the jobs read.  Prices are JSON
# strings; times are epoch milliseconds.
CANDLE_MESSAGE = T.StructType(
    [
        T.StructField("stream", T.StringType()),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("e", T.StringType()),
                    T.StructField("E", T.LongType()),
                    T.StructField("s", T.StringType()),
                    T.StructField(
                        "k",
                        T.StructType(
                            [
                                T.StructField("t", T.LongType()),
                                T.StructField("T", T.LongType()),
                                T.StructField("s", T.StringType()),
                                T.StructField("i", T.StringType()),
                                T.StructField("o", T.StringType()),
                                T.StructField("c", T.StringType()),
                                T.StructField("h", T.StringType()),
                                T.StructField("l", T.StringType()),
                                T.StructField("v", T.StringType()),
                                T.StructField("n", T.LongType()),
                                T.StructField("x", T.BooleanType()),
                                T.StructField("q", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

# Trade feed message.  ``t`` (trade id) and ``T`` (trade time) differ only in
# case, so this schema is kept separate from the candle one.
TRADE_MESSAGE = T.StructType(
    [
        T.StructField("e", T.StringType()),
        T.StructField("E", T.LongType()),
        T.StructField("s", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("p", T.StringType()),
        T.StructField("q", T.StringType()),
        T.StructField("T", T.LongType()),
        T.StructField("m", T.BooleanType()),
        T.StructField("M", T.BooleanType()),
    ]
)
