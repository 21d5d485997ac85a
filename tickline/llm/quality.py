"""Quality classifier: a kernel ridge model over document statistics.

Each text is reduced to a few statistics of its characters, words and lines.
Random Fourier features of the standardised statistics approximate a Gaussian
kernel, so a linear ridge fit on them is a kernel machine.  The fit needs only
the sums ``Z'Z`` and ``Z'y``, which every partition adds up for its labelled
rows.  Isotonic regression over counts per score bin then turns raw scores
into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.text import partition_sum, utf8
from tickline.session import materialize

FOURIER = 256
BINS = 2000


def _byte_class(characters: bytes) -> np.ndarray:
    member = np.zeros(256)
    member[list(characters)] = 1
    return member


#: Shares of bytes that a text is described by.
CLASSES = np.stack([
    _byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _byte_class(b"abcdefghijklmnopqrstuvwxyz"), _byte_class(b"0123456789"),
    _byte_class(b" \t"), _byte_class(b"\n"), _byte_class(b".,;:'\"-()"), _byte_class(b"!?"), _byte_class(b"#*$%&<>=+@^~_/\\"),
    _byte_class(b"|[]{}"), _byte_class(range(128, 256)),
])
STATISTICS = len(CLASSES) + 11


def statistics(text: bytes) -> np.ndarray:
    """The statistics of one text, all finite; an empty text has zeros."""
    out = np.zeros(STATISTICS)
    words = text.split()
    if not words:
        return out
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = CLASSES @ counts / len(text)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    seen = Counter(words)
    lines = [line for line in text.split(b"\n") if line]
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    pairs = len(set(zip(words, words[1:])))
    out[: len(CLASSES)] = np.sqrt(shares)
    out[len(CLASSES) :] = (
        np.log1p(len(words)), lengths.mean(), lengths.std(), np.log1p(lengths.max()),
        len(seen) / len(words), seen.most_common(1)[0][1] / len(words), repeats / len(words), pairs / len(words),
        len(set(lines)) / max(len(lines), 1), np.log1p(len(words) / max(len(lines), 1)),
        float((lengths == 1).mean()),
    )
    return out


@dataclass(frozen=True)
class QualityModel:
    """Scores statistics with the fitted features, weights and calibration."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # raw scores, increasing, and the probabilities there
    chance: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(x @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, x, np.ones((len(x), 1))])

    def raw_score(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_score(stats), self.raw, self.chance)


def document_statistics(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id`` and ``stats``, from the whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(text) for text in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, stats array<double>")


def fit_quality(labelled: DataFrame, ridge: float = 1e-4, width: float = 6.0, seed: int = 11) -> QualityModel:
    """Fits the model on rows of ``stats`` and ``label`` (0 or 1).

    ``width`` is the kernel's width in standard deviations, ``ridge`` the
    penalty per row.  Without rows every text scores 0.5; rows whose label is
    null take no part."""
    labelled = labelled.where("label is not null")

    def stacked(batches):
        for batch in batches:
            if batch.num_rows:
                yield np.stack(batch["stats"].to_numpy(zero_copy_only=False)), batch["label"].to_numpy(zero_copy_only=False).astype(float)

    def moments(batches):
        total = np.zeros((3, STATISTICS))
        for x, _ in stacked(batches):
            total += [np.full(STATISTICS, len(x)), x.sum(axis=0), (x**2).sum(axis=0)]
        return total

    sums = partition_sum(labelled, moments)
    if sums is None or not sums[0, 0]:
        none = np.zeros(STATISTICS)
        return QualityModel(none, none + 1, np.zeros((STATISTICS, 1)), np.zeros(1), np.zeros(STATISTICS + 2), np.array([0.0]), np.array([0.5]))
    rows, mean = sums[0, 0], sums[1] / sums[0, 0]
    scale = np.sqrt(np.maximum(sums[2] / rows - mean**2, 1e-8))
    dice = np.random.default_rng(seed)
    start = QualityModel(
        mean, scale, dice.normal(size=(STATISTICS, FOURIER)) / width, dice.uniform(0, 2 * np.pi, FOURIER), np.zeros(FOURIER + STATISTICS + 1),
        np.array([0.0]), np.array([0.5]),
    )

    def normal_equations(batches):
        total = np.zeros((FOURIER + STATISTICS + 1, FOURIER + STATISTICS + 2))
        for x, y in stacked(batches):
            z = start.features(x)
            total += z.T @ np.column_stack([z, y])
        return total

    sums = partition_sum(labelled, normal_equations)
    weights = np.linalg.solve(sums[:, :-1] + ridge * rows * np.eye(len(sums)), sums[:, -1])
    fitted = QualityModel(mean, scale, start.frequencies, start.phases, weights, start.raw, start.chance)
    edges = np.linspace(-0.5, 1.5, BINS + 1)

    def counts(batches):
        total = np.zeros((2, BINS))
        for x, y in stacked(batches):
            bins = np.clip(np.searchsorted(edges, fitted.raw_score(x)) - 1, 0, BINS - 1)
            total += [np.bincount(bins, minlength=BINS), np.bincount(bins, y, minlength=BINS)]
        return total

    raw, chance = isotonic((edges[:-1] + edges[1:]) / 2, *partition_sum(labelled, counts))
    return QualityModel(mean, scale, start.frequencies, start.phases, weights, raw, chance)


def isotonic(at: np.ndarray, rows: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing rates closest to ``positives / rows``, as points to
    interpolate between: neighbours whose rates fall are pooled.  One row of
    either label per pool keeps scores off 0 and 1."""
    pools: list[list[float]] = []
    for x, n, k in zip(at, rows, positives):
        if n:
            pools.append([n, k, n * x])
            while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    pooled = np.array(pools)
    chance = np.maximum.accumulate((pooled[:, 1] + 0.5) / (pooled[:, 0] + 1))
    return pooled[:, 2] / pooled[:, 0], chance


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> tuple[QualityModel, DataFrame]:
    """The model fitted on all ``labels`` (``doc_id`` and ``label``) that have
    a document, and the statistics of all documents."""
    stats = materialize(document_statistics(docs), "statistics")
    labelled = stats.join(labels.select("doc_id", F.col(label).alias("label")), "doc_id").select("stats", "label")
    return fit_quality(materialize(labelled, "labelled")), stats


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Per document ``doc_id`` and ``score``, the chance of label 1.

    Null text scores as empty text.  Repeated rows are scored, and repeated
    labels counted, each.  Without labels every score is 0.5.
    """
    model, stats = train_quality(docs, labels, label)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(np.stack(batch["stats"].to_numpy(zero_copy_only=False)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return stats.mapInArrow(run, "doc_id long, score double")


def keep_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, unchanged, whose own text scores at least ``least``."""
    model, _ = train_quality(docs, labels, label)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(np.stack([statistics(text) for text in utf8(batch["text"])]))
                yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(run, docs.schema)
