"""Chat formatting: one training example per assistant turn.

A turn is written as ``### role: text</turn>`` and a line break.  Each example
holds all turns up to and including one assistant turn, and only that reply is
trainable.  Turns after the last reply make a final example without a
trainable part, so the examples hold the whole conversation.

Marks inside texts are escaped with backslashes, which are doubled
themselves, so reading an example back gives the exact turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "</turn>\n"
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_HASHES = re.compile("###+")
BATCH_CHARS = 4_000_000


def escape(text: str) -> str:
    text = text.replace("\\", "\\\\").replace("</turn>", "<\\/turn>")
    return _HASHES.sub(lambda m: "\\#" * len(m[0]), text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def opening(role: str) -> str:
    return f"### {escape(role).replace(':', chr(92) + ':')}: "


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted text as ``(role, text)``."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def chat_examples(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Per example ``conv_id``, ``example`` (from 0), ``text``, and
    ``loss_start`` and ``loss_end``, the trainable characters.

    Turns are ordered by ``turn`` (null last), ties by role and text; repeated
    rows are turns of their own.  Null role or text is empty.  A task holds
    one conversation's text, and its examples stream out as they are built; a
    conversation's examples follow each other in one partition, in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        conversation, example, context, written = None, 0, "", 0
        for conv_id, role, text in _rows(batches, "conv_id", "role", "text"):
            if conv_id != conversation:
                if len(context) > written:
                    rows.append((conversation, example, context, len(context), len(context)))
                    chars += len(context)
                conversation, example, context, written = conv_id, 0, "", 0
            start = context + opening(role or "")
            said = start + escape(text or "")
            context = said + END
            if role == trained_role:
                rows.append((conv_id, example, context, len(start), len(said)))
                example, written, chars = example + 1, len(context), chars + len(context)
            if chars >= BATCH_CHARS:
                yield _batch(rows)
                rows, chars = [], 0
        if len(context) > written:
            rows.append((conversation, example, context, len(context), len(context)))
        if rows:
            yield _batch(rows)

    ordered = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_last(), "role", "text"
    )
    return ordered.mapInArrow(run, "conv_id long, example long, text string, loss_start long, loss_end long")


def _rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield from zip(*(part[c].to_pylist() for c in columns))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["conv_id", "example", "text", "loss_start", "loss_end"]
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the output of ``chat_examples`` says, read back per conversation:
    ``n_turns`` and ``turns_sha256`` of its turns (role, line break, text,
    line break), ``loss_chars`` and ``loss_sha256`` of the trainable texts in
    order, and ``formatted_chars`` of all examples."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        done: list[tuple] = []
        for conv_id, text, start, end in _rows(batches, "conv_id", "text", "loss_start", "loss_end"):
            if state is None or state[0] != conv_id:
                done += [_digest(*state)] if state else []
                state = [conv_id, text, hashlib.sha256(), 0, 0]
            reply = unescape(text[start:end])
            state[2].update(reply.encode())
            state[1], state[3], state[4] = text, state[3] + len(reply), state[4] + len(text)
            if len(done) >= 1000:
                yield digest_batch(done)
                done = []
        done += [_digest(*state)] if state else []
        if done:
            yield digest_batch(done)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest_batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return examples.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def _digest(conv_id, last_text, loss, loss_chars, formatted_chars):
    turns = read_turns(last_text)
    said = "".join(f"{role}\n{text}\n" for role, text in turns)
    return conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), loss_chars, loss.hexdigest(), formatted_chars
