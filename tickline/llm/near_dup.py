"""Near-duplicate documents by MinHash with odd sketches.

A document is the set of its distinct word shingles.  Two documents are
linked if their sets' Jaccard similarity reaches a threshold, and documents
that links connect form a group.

1.  One pass over the texts makes each document's MinHash samples.  Bands of
    samples become bucket keys: similar documents share a bucket with near
    certainty.  The smallest hashes of the set, a MinHash sample without
    repetition, are folded into an odd sketch, a bitmap in which each flips
    one bit.  What two documents share cancels, so the number of bits in
    which their sketches differ gives the size of their difference: for
    texts of up to BOTTOM shingles never too much and hardly less.
2.  Documents with equal sets are one group from the start, and only their
    smallest document goes on.
3.  In each bucket every document is paired with one centre, the member that
    shares the most buckets with others, as an original does among its
    edited copies.  Pairs whose
    sketches agree are confirmed on the full shingle sets, and the confirmed
    links are connected.
4.  Buckets that still hold several groups are searched again: each document
    outside the centre's group is compared with all documents of other
    groups by sketch, and what agrees is confirmed in full.  So no link
    between two groups is lost, and a large group of near copies, connected
    in step 3, is not compared pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.components import connected_components
from tickline.llm.hot_keys import join_facts
from tickline.llm.text import utf8
from tickline.session import materialize

#: Samples for bands, at most.
SAMPLES = 128
#: Smallest hashes in an odd sketch, and its size in words of 64 bits.
BOTTOM = 1024
SKETCH_WORDS = 32
#: Chance that a pair right at the threshold shares no bucket.
MISS = 1e-6
#: Standard errors by which the sample of a longer text may overstate a
#: difference that is still confirmed in full.
MARGIN = 4

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(20240607)
_FACTORS = _rng.integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, SAMPLES, dtype=np.uint32)


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words; a shorter
    text is one shingle, one without words has none."""
    tokens = text.lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        total = _mix(total * _GOLDEN + hashes[k : len(hashes) - width + 1 + k])
    total.sort()  # np.unique takes several times as long on sets of this size
    return total[np.append(True, total[1:] != total[:-1])]


def _samples(shingles: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of each of ``count`` permutations."""
    low, least = shingles.astype(np.uint32), np.full(count, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 1024):
        part = (low[start : start + 1024, None] ^ _SHIFTS[:count]) * _FACTORS[:count]
        np.minimum(least, part.min(axis=0), out=least)
    return least


def _band_keys(samples: np.ndarray, rows: int) -> np.ndarray:
    """Per document, a row of ``samples``, a bucket key for each band of
    ``rows`` samples."""
    bands = samples.reshape(len(samples), -1, rows).astype(np.uint64)
    keys = np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * _GOLDEN
    for k in range(rows):
        keys = _mix(keys * _GOLDEN + bands[:, :, k])
    return keys.view(np.int64)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity bitmap of the smallest hashes of a sorted set."""
    place = _mix(shingles[:BOTTOM]) % np.uint64(64 * SKETCH_WORDS)
    odd = np.bincount(place.astype(np.int64), minlength=64 * SKETCH_WORDS).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def band_shape(threshold: float) -> tuple[int, int]:
    """Samples per band and number of bands for ``threshold``: the longest
    bands that still find a pair at the threshold with a chance of 1 - MISS."""
    for rows in range(12, 0, -1):
        bands = math.ceil(math.log(MISS) / math.log1p(-(threshold**rows)))
        if rows * bands <= SAMPLES:
            return rows, bands
    return 1, SAMPLES


def _signatures(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    rows, bands = band_shape(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = [shingle_set(text, words) for text in utf8(part["text"])]
                keys = _band_keys(np.array([_samples(shingles, rows * bands) for shingles in sets]), rows)
                out = [
                    (len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), key, _sketch(shingles)) if len(shingles) else (0, None, None, None)
                    for shingles, key in zip(sets, keys)
                ]
                n, same, keys, sketch = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(sketch, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "same", "keys", "sketch"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, same binary, keys array<long>, sketch array<long>"
    )


def _shingles(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                sets = [shingle_set(text, words).view(np.int64) for text in utf8(rows["text"])]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` of its group (its own, if it has no near duplicate).

    Documents are linked if ``100 * |A and B| >= percent * |A or B|``.  Null
    or empty texts have no shingles and link with nothing.  Rows that repeat a
    ``doc_id`` are one document if their texts are equal; otherwise each row
    keeps its count and any of their texts links the id.  A null ``doc_id``
    takes no part and has a null component.
    """
    signed = materialize(_signatures(docs, words, percent / 100), "signatures")
    smallest = materialize(
        signed.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "copies"
    )
    known = join_facts(signed.where("same is not null"), smallest, "same", "copies").unionByName(signed.where("same is null"), allowMissingColumns=True)
    assigned = materialize(
        known.select(
            "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"),
            *[F.when(F.col("doc_id") == F.col("first_id"), F.col(c)).alias(c) for c in ("keys", "sketch")],
        ),
        "first-copies",
    )
    firsts = assigned.where("keys is not null")
    members = firsts.select("doc_id", F.explode("keys").alias("key"))
    crowded = members.groupBy("key").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1").withColumnRenamed("key", "of_key")
    met = materialize(members.join(crowded, F.col("key") == F.col("of_key")).select("key", "doc_id", "crowd"), "met")
    rank = met.groupBy(F.col("doc_id").alias("id")).agg(F.sum("crowd").alias("rank"))
    centres = (
        met.join(rank, F.col("doc_id") == F.col("id")).groupBy(F.col("key").alias("of_key"))
        .agg(F.max(F.struct("rank", (-F.col("doc_id")).alias("id"))).alias("best"))
        .select("of_key", (-F.col("best.id")).alias("centre"))
    )
    shared = materialize(met.join(centres, F.col("key") == F.col("of_key")).select("key", "doc_id", "centre"), "buckets")

    sketches = firsts.select(F.col("doc_id").alias("id"), F.struct("n_shingles", "sketch").alias("sketch"))
    pairs = materialize(
        shared.where("doc_id != centre").select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()
        .join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
        .where(_agree("sketch_a", "sketch_b", percent)).select("a", "b"),
        "pairs",
    )
    links = _confirm(docs, pairs, words, percent)
    groups = connected_components(links)

    grouped = _with_group(shared, groups, "doc_id", "of")
    grouped = materialize(_with_group(grouped, groups, "centre", "centre_of"), "members")
    mixed = grouped.where("of != centre_of").select(F.col("key").alias("of_key")).distinct()
    members = materialize(
        grouped.join(mixed, F.col("key") == F.col("of_key"), "left_semi")
        .join(sketches, F.col("doc_id") == F.col("id")).drop("id", "centre"),
        "mixed-buckets",
    )
    outside = members.where("of != centre_of").toDF("of_key", "a", "of_a", "centre_of_a", "sketch_a")
    inside = members.toDF("key", "b", "of_b", "centre_of_b", "sketch_b")
    # Each pair once: of two documents outside the centre's group, the larger id searches.
    across = materialize(
        outside.join(
            inside,
            (F.col("of_key") == F.col("key")) & (F.col("of_a") != F.col("of_b"))
            & ((F.col("of_b") == F.col("centre_of_b")) | (F.col("a") > F.col("b"))) & _agree("sketch_a", "sketch_b", percent),
        )
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        .join(pairs, ["a", "b"], "left_anti"),
        "pairs",
    )
    if not across.isEmpty():
        groups = connected_components(links.unionByName(_confirm(docs, across, words, percent)))
    return (
        assigned.select("doc_id", "n_shingles", "first_id")
        .join(groups, F.col("first_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    )


def _agree(left: str, right: str, percent: int) -> Column:
    """Whether two sketches differ in no more bits than those of two sets
    right at the threshold may.  Sets of a and b shingles then have
    ``percent * (a + b) / (100 + percent)`` in common; a sample of the
    smallest hashes sees the part below the lower of the two limits."""
    a, b = F.col(left)["n_shingles"], F.col(right)["n_shingles"]
    larger = F.greatest(a, b)
    seen = percent / (100 + percent) * (a + b) * F.least(F.lit(1.0), BOTTOM / larger)
    spread = F.when(larger > BOTTOM, 2 * MARGIN * F.sqrt(F.greatest(seen * (1 - seen / BOTTOM), F.lit(1.0)))).otherwise(0.0)
    most = F.least(a, F.lit(BOTTOM)) + F.least(b, F.lit(BOTTOM)) - 2 * seen + spread
    # One loop over the words: spelled out, they make a method too long for Java to compile.
    bits = F.zip_with(F.col(left)["sketch"], F.col(right)["sketch"], lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return (100 * F.least(a, b) >= percent * larger) & (differing <= most + 0.001)


def _with_group(members: DataFrame, groups: DataFrame, column: str, name: str) -> DataFrame:
    return members.join(groups, F.col(column) == F.col("node"), "left").withColumn(name, F.coalesce("component", column)).drop("node", "component")


def _confirm(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = materialize(_shingles(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), words), "shingles")
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return materialize(
        both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"), "links"
    )
