"""Numeric column expressions: decimal-text parsing and the guarded ratios
used as features.

All of them return null instead of raising (Spark runs with ANSI mode on,
where a plain cast of bad text or a division by zero fails the job) and
never return NaN or infinity, so a later ``na.drop`` removes bad rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text, optionally signed, with an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """The double value, or null where it is NaN or infinite."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(_INF)), c)


def parse_decimal(c: Column | str) -> Column:
    """Decimal text to double; empty, non-numeric, NaN or null text gives null.

    Surrounding white space is ignored and zero stays 0.0.
    """
    text = F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))
    value = text.try_cast("double")
    # The pattern is matched in one place: Spark repeats an expression wherever it is named.
    return F.when(text.rlike(DECIMAL_TEXT) & (F.abs(value) < F.lit(_INF)), value)


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """num / den, null when either side is null or den is 0."""
    num, den = _col(num), _col(den)
    return finite_or_null(F.try_divide(num, F.when(den != 0, den)))


def pair_ratio(a: Column | str, b: Column | str) -> Column:
    """Cross-asset price ratio a / b, null when b is 0 or either is null."""
    return safe_divide(a, b)


def intrabar_change(close: Column | str, low: Column | str) -> Column:
    """Live-path price change: (close - low) / low, null when low is 0."""
    return safe_divide(_col(close) - _col(low), low)


def intrabar_range(high: Column | str, low: Column | str) -> Column:
    """Live-path volatility: high - low."""
    return _col(high) - _col(low)


def no_negative_zero(c: Column | str) -> Column:
    """Adds 0.0 so that a zero result is +0.0, never -0.0."""
    return _col(c) + F.lit(0.0)
