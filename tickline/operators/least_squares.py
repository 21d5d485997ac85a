"""Least squares for many groups in one pass.

A task reduces the rows of each group to the triangular factor of their
design matrix, a small square however many rows there are.  Factors of parts
are stacked and reduced again, so they add up over tasks, and over earlier
stretches of a series, to the factor of all their rows.  Nothing is squared on
the way, which keeps the weights exact where features nearly repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def reduced(rows: np.ndarray) -> np.ndarray:
    """The triangular factor of ``rows``, always a full square."""
    width = rows.shape[1]
    if len(rows) < width:
        rows = np.vstack([rows, np.zeros((width - len(rows), width))])
    return np.linalg.qr(rows, mode="r")


def solved(factor: np.ndarray) -> np.ndarray:
    """Weights of the features, intercept first.  Of features that repeat
    each other, any split of the weight fits; the smallest weights are taken."""
    design, label = factor[:, :-1], factor[:, -1]
    size = np.linalg.norm(design, axis=0)
    size[size == 0] = 1.0
    return np.linalg.lstsq(design / size, label, rcond=1e-13)[0] / size


def group_factors(rows: DataFrame, key: str, features: Sequence[str], label: str) -> DataFrame:
    """One row per value of ``key``: its ``rows`` and their ``factor``, the
    triangle of intercept, ``features`` and ``label``, row by row.  Rows with a
    null in any of these are left out; null keys are a group."""
    width = len(features) + 2
    key_type = rows.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type), T.StructField("rows", T.LongType()), T.StructField("factor", T.ArrayType(T.DoubleType()))])
    used = rows.na.drop(subset=[*features, label]).select(key, *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate([*features, label])])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, factors = {}, {}
        for batch in batches:
            values = np.column_stack([np.ones(batch.num_rows), *[column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]]])
            groups = batch.column(0).dictionary_encode(null_encoding="encode")
            place = groups.indices.to_numpy(zero_copy_only=False)
            order = np.argsort(place, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(place[order])) + 1) if len(order) else []:
                name = groups.dictionary[place[part[0]]].as_py()
                before = [factors[name]] if name in factors else []
                factors[name] = reduced(np.vstack([*before, values[part]]))
                counts[name] = counts.get(name, 0) + len(part)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(factors), batch_type), pa.array(list(counts.values()), pa.int64()), pa.array([f.ravel() for f in factors.values()], pa.list_(pa.float64()))],
            [key, "rows", "factor"],
        )

    def merged(group: tuple, parts: pa.Table) -> pa.Table:
        stacked = np.concatenate(parts["factor"].to_pylist()).reshape(-1, width)
        total = sum(parts["rows"].to_pylist())
        return pa.table([pa.array([group[0].as_py()], batch_type), pa.array([total], pa.int64()), pa.array([reduced(stacked).ravel()], pa.list_(pa.float64()))], [key, "rows", "factor"])

    batch_type = pa.string() if isinstance(key_type, T.StringType) else pa.int32() if isinstance(key_type, T.IntegerType) else pa.int64()
    return used.mapInArrow(partial, schema).groupBy(key).applyInArrow(merged, schema)


def group_weights(factors: DataFrame, features: Sequence[str]) -> DataFrame:
    """``factors`` with the fitted ``weights``, intercept first."""
    width = len(features) + 2
    schema = T.StructType([*factors.drop("factor").schema.fields, T.StructField("weights", T.ArrayType(T.DoubleType()))])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [solved(np.reshape(factor, (width, width))) for factor in batch["factor"].to_pylist()]
            others = batch.drop_columns("factor")
            yield pa.RecordBatch.from_arrays([*others.columns, pa.array(weights, pa.list_(pa.float64()))], [*others.schema.names, "weights"])

    return factors.mapInArrow(fit, schema)


def weighted(weights: Column | str, features: Sequence[str]) -> Column:
    """The prediction of fitted weights for a row; null if a feature is."""
    weights = F.col(weights) if isinstance(weights, str) else weights
    return sum((weights[i + 1] * F.col(name) for i, name in enumerate(features)), weights[0])
