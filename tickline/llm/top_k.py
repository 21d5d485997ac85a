"""Exact top-k search by inner product with a bit-sliced index.

Vectors are quantised to integers.  A block of vectors is stored by bit: for
every component and bit, one bitmap tells which rows have it set.  A query's
scores are sums of such bitmaps, one per set bit of its own components, added
by carry-save adders for all rows and many queries at once.  The lowest bits
are left out of that sum, so it knows each score up to a small margin.

The k-th largest sum is then found from the most significant slice downward.
Rows too far below it are out; the few others, those at the boundary
included, are resolved with their exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.session import materialize

SCALE = 1024
BLOCK_ROWS = 4096
QUERY_ROWS = 256
#: About how many blocks of queries a part holds, and the most parts of an index.
QUERY_BLOCKS = 64
INDEX_PARTS = 256
#: Bits of a component that the sums use.
SUMMED_BITS = 8
_ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def quantised(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and ``floor(SCALE * x)`` of up to ``rows`` vectors of one length,
    by id.  Vectors that are null, or hold null or non-finite components, and
    rows without an id take no part.  Rows repeated in a batch count once."""
    for batch in batches:
        usable: dict[int, dict] = {}
        for key, vector in zip(batch["id"].to_pylist(), batch["vector"].to_numpy(zero_copy_only=False)):
            if key is not None and vector is not None and len(vector):
                scaled = np.floor(SCALE * np.asarray(vector, np.float64))
                if np.isfinite(scaled).all():
                    usable.setdefault(len(scaled), {})[key, scaled.tobytes()] = scaled
        for distinct in usable.values():
            found = sorted(((key, scaled) for (key, _), scaled in distinct.items()), key=lambda x: x[0])
            for start in range(0, len(found), rows):
                ids, vectors = zip(*found[start : start + rows])
                yield np.array(ids, np.int64), np.array(vectors).astype(np.int64)


def build_index(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors: ``size`` (components), ``bits``, ``ids``, ``lowest``
    (each component's least value) and ``slices``, the bitmaps of what each
    component has above it, by component and bit."""

    def run(batches):
        for ids, values in quantised(batches, BLOCK_ROWS):
            lowest = values.min(axis=0)
            above = values - lowest
            bits = max(1, int(above.max()).bit_length())
            rows = -(-len(ids) // 64) * 64
            planes = np.zeros((values.shape[1], bits, rows), np.uint8)
            planes[:, :, : len(ids)] = (above.T[:, None, :] >> np.arange(bits)[:, None]) & 1
            slices = np.packbits(planes, axis=2, bitorder="little")
            yield _row(size=values.shape[1], bits=bits, ids=ids, lowest=lowest, slices=slices)

    return vectors.mapInArrow(run, "size long, bits long, ids binary, lowest binary, slices binary")


def _row(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: [v.tobytes() if isinstance(v, np.ndarray) else v] for k, v in columns.items()})


def meetings(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Every block of queries with every block of the index of its size.

    Both are dealt into parts by content and copied once for each part of the
    other side.  The copies are many times what their source's size suggests to
    Spark, so they are always shuffled; a broadcast would hold them all at once.
    The number of tasks is given, as a few bytes here mean much work.
    """
    index_parts = min(INDEX_PARTS, max(1, index.count()))
    query_parts = max(1, -(-queries.count() // QUERY_BLOCKS))
    keys = ["query_size", "index_part", "query_part"]

    def dealt(blocks: DataFrame, ids: str, own: str, parts: int, other: str, others: int) -> DataFrame:
        part = F.pmod(F.xxhash64(ids), F.lit(parts)).cast("int")
        copies = blocks.withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return copies.repartition(index_parts * query_parts, *keys)

    left = dealt(index.withColumn("query_size", F.col("size")), "ids", "index_part", index_parts, "query_part", query_parts)
    right = dealt(queries, "query_ids", "query_part", query_parts, "index_part", index_parts)
    return left.join(right.hint("merge"), keys)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For every row with ``is_query`` its ``k`` best other rows (all, if
    fewer): ``query_id``, ``rank`` from 1, the match's id, and ``score``, the
    inner product of the quantised vectors.  Ties go to the smaller id.

    Blocks of queries meet every block of the index, spread over all tasks,
    and send on ``k`` rows per query.  Vectors match those of their own
    length; a row never matches its own id.  Repeated rows count once, and an
    id with several vectors takes part with each.
    """
    spark = vectors.sparkSession
    columns = [F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector")]
    index = materialize(build_index(vectors.select(*columns)), "bit-slices")

    def pack(batches):
        for ids, values in quantised(batches, QUERY_ROWS):
            yield _row(query_size=values.shape[1], query_ids=ids, queries=values)

    queries = vectors.where(is_query).select(*columns).coalesce(max(1, spark.sparkContext.defaultParallelism))
    packed = materialize(queries.mapInArrow(pack, "query_size long, query_ids binary, queries binary"), "queries")

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield search(row, k)

    # A joined row holds a whole block: few of them go to Python at a time.
    before = spark.conf.get(_ARROW_ROWS, "10000")
    spark.conf.set(_ARROW_ROWS, "16")
    try:
        best = materialize(
            meetings(index, packed).select("bits", "size", "ids", "lowest", "slices", "query_ids", "queries")
            .mapInArrow(run, "query_id long, vec_id long, score long"), "matches"
        )
    finally:
        spark.conf.set(_ARROW_ROWS, before)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("vec_id").alias(id_column), "score"
    )


def search(block: dict, k: int) -> pa.RecordBatch:
    """The best ``k`` rows of one block for each query of a query block."""
    ids, lowest = (np.frombuffer(block[c], np.int64) for c in ("ids", "lowest"))
    query_ids = np.frombuffer(block["query_ids"], np.int64)
    queries = np.frombuffer(block["queries"], np.int64).reshape(len(query_ids), -1)
    packed = np.frombuffer(block["slices"], np.uint8).reshape(len(lowest), block["bits"], -1)
    own_rows = int(np.unique(ids, return_counts=True)[1].max())
    near = _boundary(packed.view(np.uint64), queries, len(ids), k + own_rows)
    planes = np.unpackbits(packed, axis=2, count=len(ids), bitorder="little")
    values = lowest[:, None] + sum(planes[:, b].astype(np.int64) << b for b in range(block["bits"]))
    out = []
    for own, query, rows in zip(query_ids, queries, near):
        rows = np.flatnonzero(np.unpackbits(rows.view(np.uint8), count=len(ids), bitorder="little"))
        rows = rows[ids[rows] != own]
        scores = query @ values[:, rows]
        best = np.lexsort((ids[rows], -scores))[:k]
        out.append((np.full(len(best), own), ids[rows][best], scores[best]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])


def _boundary(slices: np.ndarray, queries: np.ndarray, rows: int, k: int) -> np.ndarray:
    """Per query the bitmap of all rows that can be among its ``k`` best."""
    everyone = np.packbits(np.arange(slices.shape[2] * 64) < rows, bitorder="little").view(np.uint64)
    everyone = np.broadcast_to(everyone, (len(queries), len(everyone))).copy()
    if rows <= k:
        return everyone
    ones = np.uint64(2**64 - 1)
    size = np.abs(queries)
    skipped = max(0, slices.shape[1] - SUMMED_BITS)
    columns: list[list[np.ndarray]] = [[] for _ in range(64)]

    def add(weight: int, bitmap: np.ndarray) -> None:
        waiting = columns[weight]
        waiting.append(bitmap)
        if len(waiting) == 3:
            a, b, c = waiting
            either = a ^ b
            columns[weight] = [either ^ c]
            add(weight + 1, (a & b) | (either & c))

    for d in range(queries.shape[1]):
        # A negative factor counts what a component lacks instead.
        flip = np.where(queries[:, d] < 0, ones, np.uint64(0))[:, None]
        factor = [(c, np.where(size[:, d] >> c & 1, ones, np.uint64(0))[:, None]) for c in range(int(size[:, d].max()).bit_length())]
        for b in range(skipped, slices.shape[1]):
            plane = slices[d, b] ^ flip
            for c, mask in factor:
                add(b - skipped + c, plane & mask)
    total = []
    for weight in range(63):
        waiting = columns[weight]
        if len(waiting) == 2:
            a, b = waiting
            waiting = [a ^ b]
            add(weight + 1, a & b)
        total.append(waiting[0] if waiting else np.zeros_like(everyone))
    while len(total) > 1 and not total[-1].any():
        total.pop()

    # The k-th largest sum, from the most significant slice downward.
    above, level, kth = np.zeros_like(everyone), everyone.copy(), np.zeros(len(queries), np.int64)
    for weight in reversed(range(len(total))):
        here = level & total[weight]
        enough = np.bitwise_count(above | here).sum(axis=1) >= k
        kth |= enough.astype(np.int64) << weight
        above = np.where(enough[:, None], above, above | here)
        level = np.where(enough[:, None], here, level & ~total[weight])
    # What the skipped bits add is less than the sum of the query's factors.
    least = np.maximum(kth - (size.sum(axis=1) if skipped else 0), 0)
    over, equal = np.zeros_like(everyone), everyone
    for weight in reversed(range(len(total))):
        bit = np.where(least >> weight & 1, ones, np.uint64(0))[:, None]
        over = over | (equal & total[weight] & ~bit)
        equal = equal & ~(total[weight] ^ bit)
    return over | equal
