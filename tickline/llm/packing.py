"""Packing token sequences: all documents end to end, cut at fixed windows.

The first pass tokenizes each text once and writes its ids with the number of
tokens before it in its partition.  A prefix sum over the partitions' totals
(one small row each) then gives every document its place in the whole, and
the second pass cuts each document at the window borders it crosses.  No
token moves between tasks for that, only the totals do, and every window but
the last is full.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.session import materialize

#: Split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space.  The split pattern never joins text across the start
#: of a run of it, so a text may be encoded word by word, each once.
_SPACE = "\t-\r \x85\xa0  -     　"
_CHUNKS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
CACHED_WORDS = 400_000
#: Control tokens of the vocabulary, which its rank file leaves out.  Where a
#: text holds one's name, the tokenizer reads the token.
CONTROL_TOKENS = {"<|endoftext|>": 50256}


class _Encoder(dict):
    """Words to their ids as little-endian unsigned 32-bit integers."""

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.control = {name: np.array([i], "<u4").tobytes() for name, i in CONTROL_TOKENS.items()}
        self.names = re.compile("(" + "|".join(map(re.escape, self.control)) + ")")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = np.array(self.encode(word), "<u4").tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        parts = self.names.split(text)
        return b"".join(self.control[part] if k % 2 else b"".join(map(self.__getitem__, _CHUNKS.findall(part))) for k, part in enumerate(parts))


def tokenize(docs: DataFrame, rank_file: str, end_id: int = 0) -> DataFrame:
    """Per document ``doc_id``, ``ids`` (binary, unsigned 32-bit little-endian,
    ``end_id`` last), its partition ``part`` and the tokens ``before`` it there.
    ``rank_file`` is a byte-level vocabulary of base64 tokens and ranks that
    every executor can read.  Null text has only the end token."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _Encoder(rank_file), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                rows = batch.slice(start, 512)
                ids = [encoder.text(text or "") + end for text in rows["text"].to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(ids, pa.binary()), rows["part"], pa.array(before + np.cumsum(sizes) - sizes), pa.array(sizes)],
                    ["doc_id", "ids", "part", "before", "doc_tokens"],
                )
                before += int(sizes.sum())

    return docs.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(
        run, "doc_id long, ids binary, part int, before long, doc_tokens long"
    )


def pack(docs: DataFrame, rank_file: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens: ``doc_id``,
    ``start`` (the document's tokens before the piece), ``length``, ``ids``
    (binary), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and
    ``boundary``: the document shares the piece's sequence with another
    partition, so the sequence is whole only with that partition's pieces.

    Every token lies in exactly one piece, and rows that repeat a document
    are packed each.  Only the last sequence can be shorter; writers pad it.
    """
    tokens = materialize(tokenize(docs, rank_file, end_id), "tokens")
    up_to = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
        .select("part", "total", F.coalesce(F.sum("total").over(up_to), F.lit(0)).alias("base"))
    )
    # One small row per task of the first pass; without the hint the tokens would be shuffled.
    placed = tokens.join(F.broadcast(bases), "part").select("doc_id", "ids", (F.col("base") + F.col("before")).alias("at"), "base", "total")
    schema = pa.schema([
        ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()), ("offset", pa.int64()), ("boundary", pa.bool_()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                ids, at, size = row["ids"], row["at"], len(row["ids"]) // 4
                start = 0
                while start < size:
                    sequence, offset = divmod(at + start, length)
                    stop = min(size, start + length - offset)
                    boundary = sequence * length < row["base"] or (sequence + 1) * length > row["base"] + row["total"]
                    rows.append((row["doc_id"], start, stop - start, ids[4 * start : 4 * stop], size, sequence, offset, boundary))
                    start = stop
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)

    return placed.mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, boundary boolean"
    )


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32``, the checksum of their ids, instead of ``ids``."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``ids`` and the ``doc_id`` and
    ``offset`` of each piece in order.  A sequence has at most as many pieces
    as tokens, so a group is small."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "start", "ids")))
    return pieces.groupBy("sequence_id").agg(ordered.alias("pieces")).select(
        "sequence_id",
        F.aggregate("pieces", F.unhex(F.lit("")), lambda done, piece: F.concat(done, piece["ids"])).alias("ids"),
        F.transform("pieces", lambda piece: F.struct(piece["doc_id"], piece["offset"])).alias("documents"),
    )
