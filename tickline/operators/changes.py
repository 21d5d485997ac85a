"""Which rows of a long series a change can alter, and where they are stored.

A value derived from the ``depth`` rows before a row changes with any of them.
So a changed row reaches itself and the ``depth`` rows after it, however long
ago it lies, and nothing else.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.sequence import DAY_MS, series_window


def dates_around(rows: DataFrame, stored: Sequence[dt.date], changed: Sequence[dt.date], depth: int) -> list[dt.date]:
    """The ``changed`` dates, and on either side as many of the ``stored``
    ones as it takes to hold ``depth`` rows.

    ``rows`` are the series' rows with their ``date``.  Only the dates next to
    changed ones are counted, and further ones while these have too few rows.
    """
    order = sorted(stored)
    place = {date: i for i, date in enumerate(order)}
    found, counts = set(changed), {}
    open_ends = {(place[date], step): 0 for date in changed if date in place for step in (-1, 1)}
    while open_ends:
        ahead = {(start, step): far + step for (start, step), far in open_ends.items() if 0 <= start + far + step < len(order)}
        missing = {order[start + far] for (start, _), far in ahead.items()} - counts.keys()
        if missing:
            counted = rows.where(F.col("date").isin(list(missing))).groupBy("date").count().collect()
            counts |= dict.fromkeys(missing, 0) | {r["date"]: r["count"] for r in counted}
        found |= {order[start + far] for (start, _), far in ahead.items()}
        held = lambda start, step, far: sum(counts[order[start + k]] for k in range(step, far + step, step))
        open_ends = {(start, step): far for (start, step), far in ahead.items() if held(start, step, far) < depth}
    return sorted(found)


def parts_around(changed: Mapping[Any, set[int]], born: Mapping[Any, Mapping[int, int]], depth: int) -> dict[Any, set[int]]:
    """Per run its ``changed`` parts of a series, and on either side as many
    others as it takes to hold ``depth`` rows that were there before the run.

    ``born`` counts the rows that each run adds to a part, ``None`` those from
    before all runs.  Rows never leave the series.
    """
    counts = dict(born.get(None, {}))
    filled, found = sorted(counts), {}
    for run in sorted(changed):
        found[run] = set(changed[run])
        for part in changed[run]:
            for side in (reversed(range(bisect_left(filled, part))), range(bisect_right(filled, part), len(filled))):
                held = 0
                for place in side:
                    found[run].add(filled[place])
                    held += counts[filled[place]]
                    if held >= depth:
                        break
        for part, rows in born.get(run, {}).items():
            if part not in counts:
                insort(filled, part)
            counts[part] = counts.get(part, 0) + rows
    return found


def reached(rows: DataFrame, time_col: str, depth: int, others: int = 0, width: int = DAY_MS, keys: Sequence[str] = ()) -> DataFrame:
    """The rows that are ``changed`` or have a changed row among the ``depth``
    before them.  ``others`` is the number of changed rows that are no longer
    part of the series; they take places between its rows, so the search goes
    that much further back and may find some rows too many.  Each value of
    ``keys`` has a series of its own."""
    back = depth + others

    def compute(frame: DataFrame, window) -> DataFrame:
        return frame.withColumn("reached", F.max("changed").over(window.rowsBetween(-back, 0)))

    marked = series_window(rows, keys=keys, order=[time_col], time_col=time_col, width=width, compute=compute, back=back)
    return marked.where("reached").drop("reached")
