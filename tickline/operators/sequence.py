"""Row-ordered windows over long series without a single-partition shuffle.

A series (one per key, or one for the whole table) is cut into time
buckets.  Windows run per ``(keys, bucket)``, so the work spreads over as
many tasks as there are buckets, and a hot key (one symbol holding a third
of all rows) is split across its buckets instead of landing in one task.

Rows near a bucket edge need rows of neighbouring buckets.  For a window
that looks ``back`` rows behind and ``forward`` rows ahead, every bucket gets
copies of the ``back`` rows before it and the ``forward`` rows after it, and
the window runs once over rows and copies.

The copies come from a list with one row per bucket, which holds the
bucket's outermost rows.  It is the only thing ordered across the whole
series, and each map task sends it no more than those few rows per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickline.functions.times import floor_div

BUCKET = "_bucket"
_RN = "_rn"
_OWN = "_own"
_OFFSET = "_offset"
_TOTAL = "_total"

DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def _order_cols(order: Sequence[str | Column], descending: bool = False) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return [c.desc() for c in cols] if descending else [c.asc() for c in cols]


def _bucketed(df: DataFrame, time_col: str | Column, width: int) -> DataFrame:
    return df.withColumn(BUCKET, floor_div(time_col, width))


def bucket_window(keys: Sequence[str], order: Sequence[str | Column]) -> WindowSpec:
    """The window spec ``compute`` functions receive: per key and bucket, in
    series order."""
    return Window.partitionBy(*keys, BUCKET).orderBy(*_order_cols(order))


def _neighbours(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], reach: int, ahead: bool
) -> DataFrame:
    """For every non-empty bucket, copies of the ``reach`` rows before it in
    its key's series, or after it if ``ahead``."""
    columns = rows.columns
    outermost = Window.partitionBy(*keys, BUCKET).orderBy(*_order_cols(order, descending=not ahead))
    edges = rows.withColumn(_RN, F.row_number().over(outermost)).where(F.col(_RN) <= reach)
    # Nearest row first, as seen from the neighbouring buckets.
    near = F.sort_array(F.collect_list(F.struct(_RN, F.struct(*columns).alias("row"))))
    buckets = edges.groupBy(*keys, BUCKET).agg(near.alias("_near"))
    series = Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc() if ahead else F.col(BUCKET).asc())
    around = F.reverse(F.collect_list("_near").over(series.rowsBetween(-reach, -1)))
    nearest = buckets.select(BUCKET, F.slice(F.flatten(around), 1, reach).alias("_near"))
    copies = nearest.select(F.col(BUCKET).alias("_to"), F.explode("_near.row").alias("row"))
    return copies.select(*[F.col("_to").alias(c) if c == BUCKET else F.col("row")[c].alias(c) for c in columns])


def series_window(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str | Column],
    time_col: str | Column,
    width: int,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
    back: int = 0,
    forward: int = 0,
) -> DataFrame:
    """Apply row-framed window columns per key in ``order``.

    ``compute(frame, w)`` must only add columns whose window frames stay
    within ``back`` rows behind and ``forward`` rows ahead over ``w``
    (lag/lead, ``rowsBetween``).  ``order`` must be a total order within a
    key; ``time_col`` (an integer, usually epoch ms) must not decrease along
    it, and ``width`` is the bucket width in its unit.
    """
    keys = list(keys)
    w = bucket_window(keys, order)
    rows = _bucketed(df, time_col, width)
    if back == 0 and forward == 0:
        return compute(rows, w).drop(BUCKET)
    everything = rows.withColumn(_OWN, F.lit(True))
    for reach, ahead in ((back, False), (forward, True)):
        if reach:
            copies = _neighbours(rows, keys, order, reach, ahead)
            everything = everything.unionByName(copies.withColumn(_OWN, F.lit(False)))
    return compute(everything, w).where(F.col(_OWN)).drop(BUCKET, _OWN)


def with_row_index(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str | Column],
    time_col: str | Column,
    width: int,
    index_col: str = "row_index",
    total_col: str | None = None,
) -> DataFrame:
    """Adds the exact 0-based position of each row in its key's series (and
    optionally the series length) without a global sort.

    Rows are numbered within buckets; per-bucket counts are accumulated over
    the small ordered bucket list and added as offsets.
    """
    keys = list(keys)
    part = [*keys, BUCKET]
    ranked = _bucketed(df, time_col, width).withColumn(
        _RN, F.row_number().over(bucket_window(keys, order))
    )
    counts = ranked.groupBy(*part).agg(F.max(_RN).alias("_n"))
    ordered = Window.partitionBy(*keys).orderBy(BUCKET)
    offsets = counts.withColumn(
        _OFFSET,
        F.coalesce(
            F.sum("_n").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).withColumn(_TOTAL, F.sum("_n").over(Window.partitionBy(*keys)))
    out = ranked.join(offsets.drop("_n"), part).withColumn(
        index_col, (F.col(_OFFSET) + F.col(_RN) - 1).cast("long")
    )
    if total_col:
        out = out.withColumn(total_col, F.col(_TOTAL).cast("long"))
    return out.drop(BUCKET, _RN, _OFFSET, _TOTAL)


def chronological_split(
    df: DataFrame,
    *,
    order: Sequence[str | Column],
    time_col: str | Column,
    width: int,
    fraction: float = 0.8,
    keys: Sequence[str] = (),
    split_col: str = "split",
) -> DataFrame:
    """Labels the first ``floor(fraction * n)`` rows of each series 'train'
    and the rest 'test' (deterministic, not sampled)."""
    indexed = with_row_index(
        df, keys=keys, order=order, time_col=time_col, width=width,
        index_col="_idx", total_col="_n_rows",
    )
    cutoff = F.floor(F.col("_n_rows") * F.lit(fraction))
    return indexed.withColumn(
        split_col, F.when(F.col("_idx") < cutoff, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_idx", "_n_rows")
