"""SQL fragments shared by the reference SQL of the jobs.

The reference SQL states, in plain DuckDB SQL over the landed tables, what
each job returns; tests compare the Spark jobs with it.
"""

from __future__ import annotations


def decimal_sql(expr: str) -> str:
    """Decimal text to DOUBLE, bad text to NULL (as parse_decimal)."""
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND NOT isinf(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def ms_timestamp_sql(expr: str) -> str:
    """Epoch milliseconds to a UTC TIMESTAMP."""
    return f"make_timestamp(({expr}) * 1000)"


def clean_bars_sql(
    columns: list[str], symbols: list[str] | None = None, raw: list[str] = ()
) -> str:
    """Latest landing per (symbol, open_time) with parsed measures and the
    ``raw`` columns as landed."""
    where = ""
    if symbols:
        where = "WHERE symbol IN (" + ", ".join(f"'{s}'" for s in symbols) + ")"
    picks = ", ".join(f"{c} AS {c}_t" for c in [*columns, *raw])
    parsed = ", ".join(
        [f"{decimal_sql(c + '_t')} AS {c}" for c in columns] + [f"{c}_t AS {c}" for c in raw]
    )
    return (
        f"SELECT symbol, open_time, {ms_timestamp_sql('open_time')} AS timestamp, {parsed} "
        f"FROM (SELECT symbol, open_time, {picks} FROM kline_bars {where} "
        f"QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY landed_at DESC) = 1)"
    )
