"""Column expressions shared by batch and streaming jobs."""

from tickline.functions.messages import (
    decode_candle,
    decode_trade,
    feature_payload,
    is_closed_candle,
    is_json,
    is_trade,
)
from tickline.functions.numbers import (
    finite_or_null,
    intrabar_change,
    intrabar_range,
    no_negative_zero,
    pair_ratio,
    parse_decimal,
    safe_divide,
)
from tickline.functions.symbols import asset_code
from tickline.functions.times import (
    epoch_ms_to_timestamp,
    epoch_seconds,
    floor_div,
    iso_utc_millis_text,
    iso_utc_text,
    parse_iso_timestamp,
    timestamp_ms,
    utc_date,
)

__all__ = [
    "asset_code",
    "decode_candle",
    "decode_trade",
    "epoch_ms_to_timestamp",
    "epoch_seconds",
    "feature_payload",
    "finite_or_null",
    "floor_div",
    "intrabar_change",
    "intrabar_range",
    "is_closed_candle",
    "is_json",
    "is_trade",
    "iso_utc_millis_text",
    "iso_utc_text",
    "no_negative_zero",
    "pair_ratio",
    "parse_decimal",
    "parse_iso_timestamp",
    "safe_divide",
    "timestamp_ms",
    "utc_date",
]
