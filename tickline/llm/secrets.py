"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to telling names, access key ids and long
hexadecimal strings.  Other strings of 20 or more encoding characters go
through a battery of randomness tests in the alphabet of the encoding they
fit: chi-squared for a uniform alphabet, the number of runs, and the serial
correlation.  How many ordinary strings would pass is measured, not assumed:
for each candidate the battery also runs on decoys, strings of its length cut
from the words of the same text.  Per length band, over the whole corpus, the
lowest pass mark is taken at which decoys account for at most a given share
of what passes.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.session import materialize

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")

#: Encodings by alphabet, the smallest first.
ALPHABETS = [
    "0123456789",
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
]
_PLACES = [{c: i for i, c in enumerate(alphabet)} for alphabet in ALPHABETS]
#: Pass marks for the battery's p-value; a string's mark is how many it reaches.
MARKS = (0.001, 0.01, 0.05, 0.1, 0.2, 0.4)
#: Shortest length of each length band.
BANDS = (20, 28, 40, 64)
DECOYS = 20

SPAN = "array<struct<start:long,kind:int,end:long>>"


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the known forms, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def randomness(string: str) -> float:
    """The battery's p-value that ``string`` is random in its encoding: the
    smallest of the three tests' p-values times three."""
    places = next((p for p in _PLACES if all(c in p for c in string)), None)
    if places is None:
        return 0.0
    size, n = len(places), len(string)
    symbols = np.fromiter(map(places.__getitem__, string), np.int64, n)
    cells = max(2, min(size, n // 5))
    share = np.bincount(np.arange(size) * cells // size, minlength=cells) / size
    seen = np.bincount(symbols * cells // size, minlength=cells)
    chi = float(((seen - n * share) ** 2 / (n * share)).sum())
    # Wilson and Hilferty's normal approximation of the chi-squared tail.
    free = cells - 1
    uniform = _tail(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))
    high = symbols >= size / 2
    above = int(high.sum())
    below = n - above
    if not above or not below:
        return 0.0
    runs = 1 + int((high[1:] != high[:-1]).sum())
    mean = 1 + 2 * above * below / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    centred = symbols - symbols.mean()
    correlation = float((centred[1:] * centred[:-1]).sum() / max((centred**2).sum(), 1e-9))
    return min(1.0, 3 * min(uniform, 2 * _tail(abs(runs - mean) / spread), 2 * _tail(abs(correlation) * math.sqrt(n))))


def _tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _mark(string: str) -> int:
    return sum(randomness(string) >= mark for mark in MARKS)


def _candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, list[int]]]:
    """Start, end, length band, mark and the decoys' marks of every string
    that no known form overlaps."""
    letters, passed, reach = None, 0, 0
    for m in CANDIDATE.finditer(text):
        # Both lists are in order, so the known forms that start before the string ends are read once.
        while passed < len(known) and known[passed][0] < m.end():
            reach = max(reach, known[passed][2])
            passed += 1
        if reach > m.start():
            continue
        if letters is None:
            letters = re.sub(r"[^A-Za-z0-9]+", "", CANDIDATE.sub("", text))
        n, decoys = len(m[0]), [0] * (len(MARKS) + 1)
        if len(letters) >= n:
            for k in range(DECOYS):
                at = zlib.crc32(f"{m.start()}/{k}".encode()) % (len(letters) - n + 1)
                decoys[_mark(letters[at : at + n])] += 1
        yield m.start(), m.end(), sum(n >= b for b in BANDS) - 1, _mark(m[0]), decoys


def find_secrets(docs: DataFrame, false_share: float = 0.1) -> DataFrame:
    """Per document ``doc_id`` and ``spans``, an array of ``start``, ``kind``
    (a place in KINDS) and ``end`` (exclusive) in characters, by start.

    Null text is empty.  Known forms are always reported; of the strings that
    look random, at most an estimated ``false_share`` are ordinary ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("band", pa.int32()), ("mark", pa.int32()), ("decoys", pa.list_(pa.int64()))])
        span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
        for batch in batches:
            spans, candidates = [], []
            for text in batch["text"].to_pylist():
                known = known_spans(text or "")
                spans.append([dict(zip(("start", "kind", "end"), s)) for s in known])
                candidates.append([dict(zip(("start", "end", "band", "mark", "decoys"), c)) for c in _candidates(text or "", known)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(spans, pa.list_(span)), pa.array(candidates, pa.list_(found))], ["doc_id", "known", "candidates"]
            )

    scanned = materialize(
        docs.select("doc_id", "text").mapInArrow(
            run, f"doc_id long, known {SPAN}, candidates array<struct<start:long,end:long,band:int,mark:int,decoys:array<long>>>"
        ),
        "strings",
    )
    tested = scanned.select(F.explode("candidates").alias("c")).groupBy("c.band", "c.mark").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.get("c.decoys", F.lit(k))).alias(f"decoys_{k}") for k in range(len(MARKS) + 1)]
    )
    marks = pass_marks([row.asDict() for row in tested.collect()], false_share)
    random = F.filter("candidates", lambda c: c["mark"] >= F.get(F.array(*map(F.lit, marks)), c["band"]))
    added = F.transform(random, lambda c: F.struct(c["start"].alias("start"), F.lit(3).alias("kind"), c["end"].alias("end")))
    return scanned.select("doc_id", F.sort_array(F.concat("known", added.cast(SPAN))).alias("spans"))


def pass_marks(tested: list[dict], false_share: float) -> list[int]:
    """Per length band the lowest mark at which the decoys' rate explains at
    most ``false_share`` of the strings that pass, or one above all marks.
    ``tested`` has a row for each band and mark."""
    marks = []
    for band in range(len(BANDS)):
        rows = [r for r in tested if r["band"] == band]
        passing = [m for m in range(1, len(MARKS) + 1) if _false_share(rows, m) <= false_share]
        marks.append(min(passing, default=len(MARKS) + 1))
    return marks


def _false_share(rows: list[dict], mark: int) -> float:
    passed = sum(r["n"] for r in rows if r["mark"] >= mark)
    decoys = sum(r[f"decoys_{k}"] for r in rows for k in range(mark, len(MARKS) + 1))
    return (1 + decoys) / DECOYS / passed if passed else math.inf


def span_text(spans, keep=None):
    """Spans as ``kind:start:end``, joined by commas; ``keep`` selects some."""
    spans = F.filter(spans, keep) if keep else spans
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
