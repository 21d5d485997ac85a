"""SentencePiece BPE encoding that keeps track of the original text.

A text is normalised by the model's compiled character map: at each place the
longest key that matches is replaced.  Every normalised character remembers
the byte of the text it came from, so each piece is reported with the bytes
it covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
KNOWN_WORDS = 400_000
#: Piece types of the model file.
USER_DEFINED, BYTE = 4, 6


class CharacterMap:
    """The compiled map: a double-array trie of UTF-8 keys whose values are
    places in a list of replacement texts."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.texts = compiled[4 + size :]

    def longest(self, text: bytes, start: int) -> tuple[int, str] | None:
        """Length in bytes and replacement of the longest key at ``start``."""
        units, found = self.units, None
        unit = units[0]
        node = self._children(unit)
        for at in range(start, len(text)):
            node ^= text[at]
            unit = units[node]
            if unit & 0x800000FF != text[at]:
                break
            node ^= self._children(unit)
            if unit >> 8 & 1:
                found = at + 1 - start, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, place = found
        return length, self.texts[place : self.texts.index(b"\0", place)].decode()

    @staticmethod
    def _children(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)


class Encoder:
    """A model's own normaliser, and its merges for text already normalised."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        trainer = model.trainer_spec
        if any(p.type == USER_DEFINED for p in model.pieces) or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix:
            raise ValueError(f"{model_file}: user-defined pieces, unknown characters or white space as a suffix are not supported")
        self.rules = sentencepiece_model_pb2.NormalizerSpec()
        self.rules.CopyFrom(model.normalizer_spec)
        self.map = CharacterMap(self.rules.precompiled_charsmap) if self.rules.precompiled_charsmap else None
        #: Characters per piece, and the byte of pieces that stand for one (else -1).
        self.widths = np.array([len(p.piece) for p in model.pieces])
        self.bytes = np.array([int(p.piece[3:5], 16) if p.type == BYTE else -1 for p in model.pieces])
        self.ends = trainer.bos_id, trainer.eos_id
        plain = model.normalizer_spec
        plain.precompiled_charsmap = b""
        plain.add_dummy_prefix = plain.remove_extra_whitespaces = plain.escape_whitespaces = False
        self.merge = SentencePieceProcessor(model_proto=model.SerializeToString()).encode
        # If no piece reaches from a word into the next space, words merge apart, each kind once.
        across = re.compile(f"[^{SPACE}]{SPACE}")
        self.words = None if any(across.search(p.piece) for p in model.pieces) else re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and where in the UTF-8 text each of its
        characters starts, with the end of the last one."""
        if not text:
            return "", np.zeros(1, np.int64)
        rules = self.rules
        space = SPACE if rules.escape_whitespaces else " "
        if self.map is None and not rules.remove_extra_whitespaces:
            codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
            widths = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
            starts = np.concatenate(([0], np.cumsum(widths)))
            text = text.replace(" ", space)
            return (space + text, np.concatenate(([0], starts))) if rules.add_dummy_prefix else (text, starts)
        return self._mapped(text.encode(), space)

    def _mapped(self, text: bytes, space: str) -> tuple[str, np.ndarray]:
        parts = []
        at, stop = 0, len(text)
        while at < stop:
            found = self.map.longest(text, at) if self.map else None
            if found is None:
                lead = text[at]
                length = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
                found = length, text[at : at + length].decode()
            parts += [(char, at, at + found[0]) for char in found[1]]
            at += found[0]
        if self.rules.remove_extra_whitespaces:
            # One space of a run stays, none at either end.
            last = max((i for i, (char, _, _) in enumerate(parts) if char not in (" ", space)), default=-1)
            parts = [p for i, p in enumerate(parts[: last + 1]) if p[0] != " " or (i and parts[i - 1][0] != " ")]
        if not parts:
            return "", np.zeros(1, np.int64)
        if self.rules.add_dummy_prefix:
            parts.insert(0, (" ", parts[0][1], parts[0][1]))
        return "".join(p[0] for p in parts).replace(" ", space), np.array([p[1] for p in parts] + [parts[-1][2]])

    def _merged(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = np.array(self.merge(word), "<u4").tobytes()
            if len(word) <= 64:
                if len(self.known) >= KNOWN_WORDS:
                    self.known.clear()
                self.known[word] = ids
        return ids

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and start and end of the text's bytes that each covers."""
        normal, starts = self.normalise(text)
        ids = np.frombuffer(b"".join(map(self._merged, self.words.findall(normal) if self.words else [normal])), "<u4")
        byte = self.bytes[ids]
        widths = np.where(byte < 0, self.widths[ids], 1)
        # Of the ids of one character only the last covers it.
        widths[:-1][(byte[:-1] >= 0) & (byte[1:] >= 0x80) & (byte[1:] < 0xC0)] = 0
        ends = np.cumsum(widths)
        return ids, np.stack([starts[ends - widths], starts[ends]], axis=1)


@lru_cache(1)
def _encoder(model_file: str) -> Encoder:
    return Encoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document ``doc_id``, ``ids`` with the begin and end ids, and
    ``spans``, start and end of the UTF-8 bytes that each id covers; both are
    binary, of unsigned 32- and 64-bit little-endian integers.

    A character outside the vocabulary becomes one id per byte, of which the
    last covers it.  The begin and end ids, and the space that the model puts
    before a text, cover nothing.  Null text is empty.  Every executor must
    be able to read ``model_file``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        begin, end = (np.array([i], "<u4").tobytes() for i in encoder.ends)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows, ids, spans = batch.slice(start, 256), [], []
                for text in rows["text"].to_pylist():
                    own, covered = encoder.encode(text or "")
                    ids.append(begin + own.astype("<u4").tobytes() + end)
                    size = len((text or "").encode())
                    spans.append(np.concatenate(([[0, 0]], covered, [[size, size]])).astype("<u8").tobytes())
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(ids, pa.binary()), pa.array(spans, pa.binary())], ["doc_id", "ids", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, spans binary")


@lru_cache(1)
def _processor(model_file: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for."""
    schema = encoded.drop("text").schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                texts = [_processor(model_file).decode(np.frombuffer(ids, "<u4").tolist()) for ids in rows["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "text"])

    return encoded.drop("text").mapInArrow(run, schema)
