"""Time column expressions over epoch milliseconds.

Dates and ISO text are computed arithmetically from the epoch value, so
they are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# ISO-8601 with an explicit numeric offset ("+00:00", never "Z").
ISO_OFFSET_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, divisor: int) -> Column:
    """Integer division of a bigint rounding toward minus infinity."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(divisor))) / F.lit(divisor)).cast("long")


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC instant, keeping the milliseconds."""
    return F.timestamp_millis(_col(ms))


def epoch_seconds(ms: Column | str) -> Column:
    """The ``time_numeric`` key: whole epoch seconds, floored."""
    return floor_div(ms, 1000)


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))


def timestamp_ms(ts: Column | str) -> Column:
    """A timestamp back to epoch milliseconds."""
    return F.unix_millis(_col(ts))


def iso_utc_text(ms: Column | str) -> Column:
    """'yyyy-MM-ddTHH:mm:ss+00:00' for an epoch-millisecond instant."""
    secs = floor_div(ms, 1000)
    sod = F.pmod(secs, F.lit(86_400))
    return F.concat(
        F.date_format(utc_date(ms), "yyyy-MM-dd"),
        F.format_string(
            "T%02d:%02d:%02d+00:00",
            (sod / 3600).cast("int"),
            (F.pmod(sod, F.lit(3600)) / 60).cast("int"),
            F.pmod(sod, F.lit(60)).cast("int"),
        ),
    )


def iso_utc_millis_text(ms: Column | str) -> Column:
    """'yyyy-MM-ddTHH:mm:ss.SSS+00:00' for an epoch-millisecond instant."""
    secs = floor_div(ms, 1000)
    sod = F.pmod(secs, F.lit(86_400))
    return F.concat(
        F.date_format(utc_date(ms), "yyyy-MM-dd"),
        F.format_string(
            "T%02d:%02d:%02d.%03d+00:00",
            (sod / 3600).cast("int"),
            (F.pmod(sod, F.lit(3600)) / 60).cast("int"),
            F.pmod(sod, F.lit(60)).cast("int"),
            F.pmod(_col(ms), F.lit(1000)).cast("int"),
        ),
    )


def parse_iso_timestamp(text: Column | str) -> Column:
    """ISO text with an offset to an instant; unreadable text gives null."""
    return F.try_to_timestamp(_col(text), F.lit(ISO_OFFSET_PATTERN))
