"""Mixing sources to target weights by balanced sampling.

Every source gets a share of all words by its weight, at most ``max_repeats``
times what it has.  A source's documents are then all taken the same number
of times, the rate ``target / source_size``: its whole part as full repeats,
its fraction as an inclusion probability.  The cube method turns the
probabilities into yes or no so that each source's sampled words and
documents stay at their expected totals: it moves three undecided documents
at a time along the direction that changes neither total, until one of them
is decided.

Each group of documents leaves at most two undecided; these are grouped and
moved again, until one small problem per source remains, which is solved for
the closest totals.  Groups have a bounded size, so a source with a third of
all documents spreads over many tasks.  All choices derive from hashes, so
reruns agree.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.text import word_count
from tickline.session import materialize

GROUP_ROWS = 1024
#: Documents that the last flight leaves to the landing.
HELD = 10
EPS = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3) -> DataFrame:
    """Per ``source`` its ``source_size`` and its ``target``.

    Sources by code point, null last, get ``weights`` in turn.  The targets
    are ``min(max_repeats * source_size, level * weight)`` with the one level
    at which they add up to the size of all sources: it is found by filling
    sources in the order in which they reach their cap.  The windows run over
    one row per source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
        .withColumn("weight", F.get(cycle, (F.row_number().over(in_order) - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    everything = Window.partitionBy()
    filled = (
        sources.withColumn("words_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level_here", F.col("words_left") / F.col("weight_left"))
    )
    # The first source that is not filled to its cap sets the level.
    level = F.min(F.when(F.col("level_here") <= F.col("full_at"), F.struct("full_at", "level_here"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(level["level_here"], F.lit(float("inf"))) * F.col("weight"))
    return filled.select("source", "source_size", "source_docs", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size`` in words, its source's
    ``source_size`` and ``target``, and ``copies``, how often the mix takes it
    (0 to ``max_repeats``).

    Null text has size 0, null is a source of its own.  Rows that repeat a
    ``doc_id``, source and size are each drawn as a document of their own.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = materialize(source_targets(sizes, weights, max_repeats), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    planned = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "source", "size", "source_size", "target", "source_docs",
        # Rates a rounding error away from a whole number are whole.
        F.floor(rate + EPS).cast("int").alias("whole"),
        F.greatest(rate - F.floor(rate + EPS), F.lit(0.0)).alias("chance"),
    )
    largest = targets.agg(F.max("source_docs")).first()[0] or 0
    drawn = _draw(planned, largest)
    return drawn.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("drawn").cast("int")).alias("copies")
    )


def _draw(planned: DataFrame, largest: int) -> DataFrame:
    """Decides every ``chance``: adds ``drawn`` (0 or 1)."""
    undecided, settled, level = planned, [], 0
    groups = _groups(largest)
    while True:
        last = groups == 1
        moved = undecided.withColumn("part", _part(groups, largest, level)).groupBy("source", "part").applyInArrow(
            _mover(level, last), planned.schema
        )
        if last:
            settled.append(moved)
            break
        moved = materialize(moved, "drawn")
        decided = F.col("chance").isin(0.0, 1.0)
        settled.append(moved.where(decided))
        undecided, largest, level = moved.where(~decided), 2 * groups, level + 1
        groups = _groups(largest)
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.withColumnRenamed("chance", "drawn")


def _groups(rows: int) -> int:
    return max(1, -(-rows // GROUP_ROWS))


def _part(groups: int, largest: int, level: int) -> Column:
    """A group number; each source gets groups in proportion to its rows."""
    if groups == 1:
        return F.lit(0)
    own = F.ceil(F.col("source_docs") * groups / largest) if level == 0 else F.lit(groups)
    return F.pmod(F.xxhash64(F.lit(level), "doc_id", "size"), own.cast("long")).cast("int")


def _mover(level: int, last: bool):
    def move(key, rows):
        # Large documents first: what stays undecided at the end is small.
        rows = rows.drop_columns("part").sort_by([("size", "descending"), ("doc_id", "ascending")])
        dice = random.Random(f"{key[0].as_py()}/{key[1].as_py()}/{level}")
        sizes = rows["size"].to_pylist()
        chances = (settle if last else balance)(rows["chance"].to_pylist(), sizes, dice)
        return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(chances, pa.float64()))

    return move


def balance(chances: list[float], sizes: list[int], dice: random.Random) -> list[float]:
    """The flight phase: the chances moved to 0 or 1, all but two at most,
    with the sums of ``chance`` and ``chance * size`` kept."""
    chances, active = list(chances), []
    for i, chance in enumerate(chances):
        if chance <= EPS or chance >= 1 - EPS:
            chances[i] = float(round(chance))
            continue
        active.append(i)
        if len(active) < 3 and not (len(active) == 2 and sizes[active[0]] == sizes[active[1]]):
            continue
        if len(active) == 2:
            direction = (1.0, -1.0)
        else:
            a, b, c = (sizes[k] for k in active)
            direction = (1.0, -1.0, 0.0) if a == b else (float(b - c), float(c - a), float(a - b))
        up = min((1 - chances[k]) / d if d > 0 else -chances[k] / d for k, d in zip(active, direction) if d)
        down = min(chances[k] / d if d > 0 else (chances[k] - 1) / d for k, d in zip(active, direction) if d)
        step = up if dice.random() * (up + down) < down else -down
        for k, d in zip(active, direction):
            moved = chances[k] + step * d
            chances[k] = 0.0 if moved <= EPS else 1.0 if moved >= 1 - EPS else moved
        active = [k for k in active if 0.0 < chances[k] < 1.0]
    return chances


def settle(chances: list[float], sizes: list[int], dice: random.Random) -> list[float]:
    """The last flight and the landing.  A few documents of all sizes sit out
    the flight; with the two it leaves, every combination is tried, and the
    one whose words and documents come closest to the expected totals wins."""
    held = sorted({round(i * (len(sizes) - 1) / max(HELD - 1, 1)) for i in range(min(HELD, len(sizes)))})
    flown = [i for i in range(len(sizes)) if i not in set(held)]
    chances = list(chances)
    for i, chance in zip(flown, balance([chances[i] for i in flown], [sizes[i] for i in flown], dice)):
        chances[i] = chance
    rest = [i for i, c in enumerate(chances) if EPS < c < 1 - EPS]
    picks = np.array(list(product((0.0, 1.0), repeat=len(rest)))).reshape(2 ** len(rest), len(rest))
    open_sizes, open_chances = np.array([sizes[i] for i in rest], float), np.array([chances[i] for i in rest], float)
    off = np.abs(picks @ open_sizes - open_chances @ open_sizes) + np.abs(picks.sum(axis=1) - open_chances.sum())
    for i, taken in zip(rest, picks[off.argmin()]):
        chances[i] = float(taken)
    return [float(round(c)) for c in chances]
