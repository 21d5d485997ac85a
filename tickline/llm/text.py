"""Shared text definitions.

A *word* is a maximal run of characters other than the six ASCII white-space
characters (space and U+0009 to U+000D).  ``bytes.split()`` without an
argument splits UTF-8 text at exactly these characters, and ``bytes.lower()``
lower-cases A-Z only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
#: Java patterns for one white-space character and for a word.
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is.  ``lower`` does the
    same on ASCII-only text, where one byte is one character, and is faster."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes, null as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def partition_sum(df: DataFrame, totals: Callable[[Iterator[pa.RecordBatch]], np.ndarray], number: type = np.float64) -> np.ndarray | None:
    """Sums one numpy array per partition over all partitions.

    ``totals`` reduces a partition's batches to one array of a fixed shape.
    The arrays are added in a tree on the executors, so the driver receives a
    few of them, whatever the number of partitions.  They travel as ``number``,
    single precision where half the bytes count for more.  None without partitions.
    """

    def reduce_partition(batches):
        total = totals(batches)
        yield pa.RecordBatch.from_pydict(
            {"shape": [list(total.shape)], "data": [total.astype(number).tobytes()]},
            schema=pa.schema([("shape", pa.list_(pa.int32())), ("data", pa.binary())]),
        )

    arrays = df.mapInArrow(reduce_partition, "shape array<int>, data binary").rdd.map(
        lambda row: np.frombuffer(bytes(row.data), number).reshape(row.shape)
    )
    if arrays.getNumPartitions() == 0:
        return None
    return arrays.treeAggregate(None, _add, _add, depth=2)


def _add(a, b):
    return b if a is None else a if b is None else a + b
