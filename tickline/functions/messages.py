"""Feed message decoding and request/payload encoding as column
expressions.

Messages are decoded with ``from_json`` against an explicit, minimal schema
per feed.  A payload that is not valid JSON decodes to a struct of nulls, so
every test on a decoded field is false for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.schemas import CANDLE_MESSAGE, TRADE_MESSAGE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Field names given to the decoded candle envelope, in schema order (the
# message keys e/E and t/T differ only in case; see TRADE_FIELDS).
CANDLE_FIELDS = (
    "struct<stream:string,data:struct<event:string,event_ms:bigint,symbol:string,"
    "k:struct<open_ms:bigint,close_ms:bigint,symbol:string,interval:string,o:string,c:string,"
    "h:string,l:string,v:string,trades:bigint,x:boolean,q:string>>>"
)


def decode_candle(payload: Column | str) -> Column:
    """Candle envelope ``{"stream", "data": {"e", "E", "s", "k": {...}}}`` as
    a struct with data.event, data.symbol and data.k.open_ms / close_ms for
    the case-colliding keys; the bar's o, c, h, l, v, x keep their names."""
    return _decode(payload, CANDLE_MESSAGE, CANDLE_FIELDS)


# Field names given to the decoded trade message, in schema order.  The
# message keys ``t`` (trade id) and ``T`` (trade time) differ only in case,
# which Spark's case-insensitive resolution would treat as ambiguous, so the
# decoded struct is cast by position to these distinct names.
TRADE_FIELDS = "struct<event:string,event_ms:bigint,symbol:string,trade_id:bigint,price:string," \
    "qty:string,trade_ms:bigint,buyer_maker:boolean,best_match:boolean>"


def decode_trade(payload: Column | str) -> Column:
    """Trade message ``{"e", "E", "s", "t", "p", "q", "T", "m", "M"}`` as a
    struct of event, event_ms, symbol, trade_id, price, qty, trade_ms,
    buyer_maker and best_match."""
    return _decode(payload, TRADE_MESSAGE, TRADE_FIELDS)


def is_json(payload: Column | str) -> Column:
    """True when the whole text is one well-formed JSON value.

    The parser stops after a complete value and ignores what follows, so the
    text is parsed inside an array and inside an object: trailing text breaks
    at least one of them.
    """
    payload = _col(payload)
    in_array = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), payload, F.lit("}")))
    return in_array.isNotNull() & in_object.isNotNull()


def _decode(payload: Column | str, schema: T.StructType, fields: str) -> Column:
    """The message as ``fields``, null unless it is the whole text.

    Parsed as the only element of an array, a message with text after it is
    malformed or has company; only a stray closing bracket needs a look.
    """
    payload = _col(payload)
    text = F.when(~payload.rlike(r"\]\s*$"), F.concat(F.lit("["), payload, F.lit("]")))
    parsed = F.from_json(text, T.ArrayType(schema)).cast(f"array<{fields}>")
    return F.get(F.get(F.filter(F.array(parsed), lambda found: F.size(found) == 1), F.lit(0)), F.lit(0))


def is_closed_candle(msg: Column) -> Column:
    """A decoded candle message that carries a finalized bar."""
    return msg["data"]["k"].isNotNull() & F.coalesce(msg["data"]["k"]["x"], F.lit(False))


def is_trade(msg: Column) -> Column:
    """A decoded trade-feed message of event type 'trade'."""
    return F.coalesce(msg["event"] == F.lit("trade"), F.lit(False))


def feature_payload(features: list[str]) -> Column:
    """JSON request body ``{"features": {name: value, ...}}`` for a row."""
    return F.to_json(F.struct(F.struct(*[F.col(f) for f in features]).alias("features")))
