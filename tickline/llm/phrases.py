"""Collocations: phrases whose words occur together more often than apart.

A Rabin-Karp fingerprint stands for every run of one to ``max_words`` words.
It is the difference of two prefix sums of a polynomial over the words'
hashes, so a task computes all fingerprints of a stretch of text at once, and
counts them before anything moves.  The shuffle adds up fingerprints, in
buckets of bounded size, and keeps a pointer to one document that holds each.
Only for fingerprints that are frequent enough is the phrase looked up in the
text that the pointer names.

A second, short checksum travels with each fingerprint.  Where one
fingerprint came with two checksums, different phrases share it: these few
are counted again by their text, so counts are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.session import materialize

#: Punctuation and line ends that no phrase crosses, and the spaces between words.
BREAKS, SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"
_TABLE = bytes.maketrans(BREAKS + SPACES, b"\n" * len(BREAKS) + b" " * len(SPACES))
#: Odd base of the polynomial and its inverse, modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: A task counts this many words at a time; a bucket gets the runs of about as many characters.
HELD_WORDS = 1_000_000
BUCKET_CHARS = 8_000_000
KNOWN_WORDS = 1_000_000

COUNTED = pa.schema([
    ("lang", pa.string()), ("bucket", pa.int64()), ("words", pa.int64()), ("prints", pa.binary()), ("checks", pa.binary()),
    ("counts", pa.binary()), ("docs", pa.binary()),
])
FOUND = pa.schema([
    ("lang", pa.string()), ("print", pa.int64()), ("count", pa.int64()), ("shared", pa.bool_()), ("doc", pa.int64()),
])
PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("length", pa.int64()), ("count", pa.int64())])


def sql_schema(schema: pa.Schema) -> str:
    names = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary", pa.bool_(): "boolean"}
    return ", ".join(f"`{field.name}` {names[field.type]}" for field in schema)


def words_of(text: str) -> list[bytes]:
    """Words in order, with ``\\n`` for each break between pieces."""
    spaced = text.encode().lower().translate(_TABLE).replace(b"\n", b" \n ")
    return [word for word in spaced.split(b" ") if word]


class _Hashes(dict):
    """Words to 64-bit hashes; 0 is a break."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = 0 if word == b"\n" else xxhash.xxh3_64_intdigest(word) | 1
        return value


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """The polynomial of every run of ``length`` words, by its first word.

    With prefix sums of ``hash * BASE ** place``, a run is the difference of
    two of them, divided by the power of its first place.
    """
    n = len(hashes)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(BASE, n), dtype=np.uint64)))
    prints = (sums[length:] - sums[:-length]) * _powers(INVERSE, n)[: n - length + 1]
    return _mixed(prints + np.uint64(length))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads a difference in any bit over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _runs(hashes: np.ndarray, max_words: int, bits: int) -> tuple[np.ndarray, ...]:
    """Fingerprint, checksum, first place and length of every run within a piece."""
    found = []
    for length in range(1, min(max_words, len(hashes)) + 1):
        whole = np.lib.stride_tricks.sliding_window_view(hashes != 0, length).all(axis=1)
        places = np.flatnonzero(whole)
        # The checksum is the same polynomial over other hashes of the words.
        checks = fingerprints(_mixed(hashes), length)[places] >> np.uint64(48)
        prints = fingerprints(hashes, length)[places] >> np.uint64(64 - bits)
        found.append((prints, checks.astype(np.uint16), places, np.full(len(places), length, np.uint8)))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.uint64),) * 4


def _groups(prints: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by fingerprint, and where in it the fingerprint or its checksum changes."""
    order = np.argsort(prints, kind="stable")
    prints, checks = prints[order], checks[order]
    changes = (prints[1:] != prints[:-1]) | (checks[1:] != checks[:-1])
    return order, np.flatnonzero(np.append(len(prints) > 0, changes))


def count_runs(docs: DataFrame, buckets: int, max_words: int, bits: int) -> DataFrame:
    """Counted fingerprints per task, language and bucket, as packed arrays.
    ``docs`` has ``lang``, ``doc`` (a key) and ``text``."""

    def flush(lang: str, held: list) -> Iterator[pa.RecordBatch]:
        hashes = np.concatenate([h for _, h in held])
        sizes = np.array([len(h) for _, h in held])
        keys = np.repeat(np.array([d for d, _ in held], np.int64), sizes)
        prints, checks, places, lengths = _runs(hashes, max_words, bits)
        # Phrases that share a fingerprint stay apart by their checksums.
        order, starts = _groups(prints, checks)
        counts = np.diff(np.append(starts, len(prints)))
        first = order[starts]
        bucket = prints[first] % np.uint64(buckets)
        # In the order of the text, neighbours share their document, which packs well.
        into = np.lexsort((places[first], bucket))
        first, counts, bucket = first[into], counts[into], bucket[into]
        edges = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(first)) if len(first) else [0]
        columns = [prints[first], checks[first], counts.astype(np.uint32), keys[places[first]]]
        rows = [
            (lang, int(bucket[a]), int(counts[a:b][lengths[first[a:b]] == 1].sum()), *[column[a:b].tobytes() for column in columns])
            for a, b in zip(edges[:-1], edges[1:])
        ]
        for k in range(0, len(rows), 64):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[k : k + 64]), COUNTED)], schema=COUNTED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size = _Hashes(), {}, 0
        for batch in batches:
            for lang, doc, text in zip(*[column.to_pylist() for column in batch.columns]):
                words = words_of(text)
                hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                held.setdefault(lang, []).append((doc, np.append(hashes, np.uint64(0))))
                size += len(words) + 1
                if size >= HELD_WORDS:
                    for name, texts in held.items():
                        yield from flush(name, texts)
                    held, size = {}, 0
        for name, texts in held.items():
            yield from flush(name, texts)

    return docs.select("lang", "doc", "text").mapInArrow(run, sql_schema(COUNTED))


def _adder(min_count: int):
    """Adds up one bucket: a row for each frequent fingerprint, and one
    without a fingerprint for the number of words."""

    def add(key: tuple, table: pa.Table) -> pa.Table:
        prints, checks = _unpacked(table["prints"], np.uint64), _unpacked(table["checks"], np.uint16)
        order, starts = _groups(prints, np.zeros_like(checks))
        checks, counts = checks[order], _unpacked(table["counts"], np.uint32)[order]
        total = np.add.reduceat(counts, starts, dtype=np.int64)
        often = total >= min_count
        shared = np.minimum.reduceat(checks, starts) != np.maximum.reduceat(checks, starts)
        first = order[starts[often]]
        found = [prints[first].astype(np.int64), total[often], shared[often], _unpacked(table["docs"], np.int64)[first]]
        words = sum(table["words"].to_pylist())
        columns = [[key[0].as_py()] * (len(first) + 1)] + [[head, *column.tolist()] for head, column in zip((None, words, False, None), found)]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, FOUND)], schema=FOUND)

    return add


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The packed arrays of all rows, end to end."""
    parts = []
    for chunk in column.chunks:
        offsets = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
        parts.append(np.frombuffer(chunk.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].view(kind))
    return np.concatenate(parts)


def _phrase_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 4, PHRASES)], schema=PHRASES)


def _named(docs: DataFrame, max_words: int, bits: int) -> DataFrame:
    """The phrases that ``pointers`` (fingerprints and counts) mean, read from ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hashes()
        for batch in batches:
            rows = []
            for lang, text, pointers in zip(*[column.to_pylist() for column in batch.columns]):
                words = words_of(text)
                prints, _, places, lengths = _runs(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), max_words, bits)
                order = np.argsort(prints)
                wanted = np.array([p["print"] for p in pointers], np.int64).astype(np.uint64)
                for pointer, k in zip(pointers, order[np.searchsorted(prints, wanted, sorter=order)]):
                    rows.append((lang, b" ".join(words[places[k] : places[k] + lengths[k]]).decode(), int(lengths[k]), pointer["count"]))
            yield _phrase_batch(rows)

    return docs.select("lang", "text", "pointers").mapInArrow(run, sql_schema(PHRASES))


def _recount(docs: DataFrame, shared: np.ndarray, max_words: int, bits: int) -> DataFrame:
    """Occurrences, by their text, of phrases with a fingerprint in ``shared``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hashes()
        for batch in batches:
            found = Counter()
            for lang, text in zip(*[column.to_pylist() for column in batch.columns]):
                words = words_of(text)
                prints, _, places, lengths = _runs(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), max_words, bits)
                for k in np.flatnonzero(np.isin(prints, shared)):
                    found[lang, b" ".join(words[places[k] : places[k] + lengths[k]]).decode(), int(lengths[k])] += 1
            yield _phrase_batch([(*phrase, count) for phrase, count in found.items()])

    return docs.select("lang", "text").mapInArrow(run, sql_schema(PHRASES))


def frequent_phrases(docs: DataFrame, min_count: int = 10, max_words: int = 3, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``max_words`` words with at least ``min_count``
    occurrences in their language: ``lang``, ``phrase``, ``length`` in words
    and ``count``; and the number of all ``words`` per ``lang``.

    A-Z count as lower case, null languages as ``und``, null texts as empty.
    Every row of ``docs`` counts, repeated ones too.  ``bits`` is the width of
    the fingerprints; a smaller one only means more recounting.
    """
    text = F.coalesce("text", F.lit(""))
    lang = F.coalesce("lang", F.lit("und"))
    rows = docs.select(lang.alias("lang"), F.xxhash64("doc_id", text, lang).alias("doc"), text.alias("text"))
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counted = count_runs(rows, 1 + chars // BUCKET_CHARS, max_words, bits)
    found = materialize(counted.groupBy("lang", "bucket").applyInArrow(_adder(min_count), sql_schema(FOUND)), "fingerprints")
    words = found.where("print is null").groupBy("lang").agg(F.sum("count").alias("words"))
    pointers = (
        found.where("print is not null and not shared").groupBy("doc", "lang")
        .agg(F.collect_list(F.struct("print", "count")).alias("pointers"))
    )
    phrases = _named(rows.join(pointers, ["doc", "lang"]), max_words, bits)
    shared = found.where("shared").select("print").distinct()
    if not shared.isEmpty():
        # Two phrases in 2 ** 64 fingerprints: a handful, whatever the corpus.
        doubtful = np.array([row[0] for row in shared.collect()], np.int64).astype(np.uint64)
        again = _recount(rows, doubtful, max_words, bits).groupBy("lang", "phrase", "length").agg(F.sum("count").alias("count"))
        phrases = phrases.unionByName(again.where(F.col("count") >= min_count))
    # Repeated documents name the same phrases again, and so does recounting in other languages.
    return materialize(phrases.distinct(), "phrases"), words


def collocations(docs: DataFrame, min_count: int = 10, max_words: int = 3, covered: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two or more words by how much more
    often they occur than chance would join their parts.

    A phrase of ``a`` occurrences, cut in two parts with ``l`` and ``r``
    occurrences, scores ``floor(1000000 * a * a / (l * r))``; its worst cut
    counts, the first of equals.  Phrases inside a longer one that has at
    least ``covered`` percent of their occurrences are left out.  Columns:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``.
    """
    phrases, words = frequent_phrases(docs, min_count, max_words)
    candidates = phrases.where("length > 1").select("lang", "phrase", "length", F.col("count").alias("a"), F.split("phrase", " ").alias("parts"))

    def part(name: str, count: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))

    stretch = lambda start, n: F.array_join(F.slice("parts", start, n), " ")
    cuts = (
        candidates.withColumn("k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("length") - 1)))
        .select("lang", "phrase", "a", "k", stretch(F.lit(1), F.col("k").cast("int")).alias("left"), stretch((F.col("k") + 1).cast("int"), (F.col("length") - F.col("k")).cast("int")).alias("right"))
        .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    )
    # Decimals hold the products exactly.
    big = lambda name: f"cast({name} as decimal(19, 0))"
    score = F.expr(f"({big('a')} * {big('a')} * 1000000) div ({big('l')} * {big('r')})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2).cast("long"), F.col("length") - 1),
        lambda n: F.transform(F.sequence(F.lit(1).cast("long"), F.col("length") - n + 1), lambda at: stretch(at.cast("int"), n.cast("int"))),
    ))
    longer = candidates.where("length > 2").select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(f"longest is null or 100 * longest < {covered} * a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return (
        kept.withColumn("rank", rank).where(F.col("rank") <= top)
        .join(words.withColumnRenamed("words", "n"), "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
