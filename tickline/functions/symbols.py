"""Symbol column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def asset_code(symbol: Column | str) -> Column:
    """The live path's asset code: upper case of the symbol's first three
    characters (so a four-letter base such as DOGE becomes DOG)."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.upper(F.substring(s, 1, 3))
