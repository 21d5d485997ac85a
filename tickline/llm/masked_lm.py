"""Masked pseudo-likelihood of documents.

A small bidirectional network predicts every token from the two tokens on
either side, with the token itself hidden.  The log-probabilities of a
document's tokens add up to its pseudo-likelihood: text unlike the rest of
the corpus scores low.

Frequent words have a token each and all others share buckets by hash.  The
network predicts a bucket; a word in it has the share of the bucket's
probability that it has of the bucket's occurrences in all documents.  Beside
other words, words are told apart much further: there each bucket has several
parts, its contexts.
Tokens are numbered by group and member, and the network predicts first the
group, then the member, so an update costs two small softmaxes.

Training covers every document once.  In each round the documents are dealt
into parts by a hash of their content, each part trains a copy of the network,
and the copies are averaged: a context by how often each copy has seen it, all
else by the tokens seen.  So scores do not depend on how the documents are stored.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import filterfalse, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.text import partition_sum, utf8
from tickline.session import materialize

GROUPS, MEMBERS = 32, 32
TOKENS = GROUPS * MEMBERS
BUCKETS = 128
CONTEXTS = 16 * BUCKETS  # a multiple, so that a context lies in one bucket
BORDER = CONTEXTS  # stands beside a text's first and last token
HIDDEN = 16
OFFSETS = (-2, -1, 1, 2)
ROUNDS = 2
BATCH = 4096
RATE = 1.0
#: A word with at least one in COMMON of all occurrences has its count sent to
#: every task: there are no more than COMMON such words at any size.
COMMON = 2**19

Parameters = dict[str, np.ndarray]


class Vocabulary(dict):
    """Lower-cased words as bytes to contexts.  A frequent word's is its token."""

    def __missing__(self, word: bytes) -> int:
        return TOKENS - BUCKETS + zlib.crc32(word) % (CONTEXTS - TOKENS + BUCKETS)

    def encode(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def tokens_of(contexts: np.ndarray) -> np.ndarray:
    """The tokens, frequent words or buckets, that ``contexts`` belong to."""
    return np.where(contexts < TOKENS, contexts, TOKENS - BUCKETS + contexts % BUCKETS)


def split(text: bytes) -> list[bytes]:
    """The words of a text, A-Z lower-cased."""
    return text.lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in all documents, as ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in utf8(batch["text"]):
                found.update(split(text))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    found = docs.select("text").mapInArrow(run, "word binary, n long")
    return materialize(found.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def build_vocabulary(words: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """The most frequent of the counted words, and each token's count."""
    top = [(bytes(row.word), row.n) for row in words.orderBy(F.desc("n"), "word").limit(TOKENS - BUCKETS).collect()]
    counts = np.zeros(TOKENS)
    for bucket, n in words.groupBy(F.crc32("word") % BUCKETS).agg(F.sum("n")).collect():
        counts[TOKENS - BUCKETS + bucket] = n
    vocabulary = Vocabulary()
    for word, n in top:
        counts[tokens_of(vocabulary[word])] -= n
    for i, (word, n) in enumerate(top):
        vocabulary[word], counts[i] = i, n
    return vocabulary, counts


def initial(counts: np.ndarray, seed: int = 5) -> Parameters:
    """A network that predicts every token at its frequency."""
    dice = np.random.default_rng(seed)
    table = counts.reshape(GROUPS, MEMBERS)
    normal = lambda *shape: dice.normal(scale=0.1, size=shape).astype(np.float32)
    # Buckets' contexts start alike: what differs between them is learnt.
    context = normal(len(OFFSETS), CONTEXTS + 1, HIDDEN)
    context[:, TOKENS - BUCKETS : BORDER] = 0
    return {
        "context": context,
        "group": normal(HIDDEN, GROUPS),
        "group_bias": np.log(table.sum(axis=1) / table.sum()).astype(np.float32),
        "given": normal(GROUPS, HIDDEN),
        "member": normal(HIDDEN, MEMBERS),
        "member_bias": np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32),
    }


def _log_softmax(x: np.ndarray) -> np.ndarray:
    # Along short rows, numpy's own maximum and sum are several times slower.
    x = x - np.ascontiguousarray(x.T).max(axis=0)[:, None]
    return x - np.log(np.exp(x) @ np.ones((x.shape[1], 1), x.dtype))


def predict(net: Parameters, around: np.ndarray, tokens: np.ndarray):
    """Each token's log-probability given the tokens ``around`` it, and what
    an update needs."""
    group, member = np.divmod(tokens, MEMBERS)
    rows = np.arange(len(tokens))
    first = np.tanh(sum(table.take(seen, axis=0) for table, seen in zip(net["context"], around)))
    second = np.tanh(first + net["given"].take(group, axis=0))
    groups = _log_softmax(first @ net["group"] + net["group_bias"])
    members = _log_softmax(second @ net["member"] + net["member_bias"].take(group, axis=0))
    return groups[rows, group] + members[rows, member], (group, member, rows, first, second, groups, members)


def learn(net: Parameters, around: np.ndarray, tokens: np.ndarray) -> None:
    """One step of gradient ascent on the mean log-probability, in place."""
    _, (group, member, rows, first, second, groups, members) = predict(net, around, tokens)
    step = np.float32(RATE / len(tokens))
    up_group, up_member = -np.exp(groups), -np.exp(members)
    up_group[rows, group] += 1
    up_member[rows, member] += 1
    up_second = (up_member @ net["member"].T) * (1 - second**2)
    up_first = (up_group @ net["group"].T + up_second) * (1 - first**2)
    net["member"] += step * (second.T @ up_member)
    net["group"] += step * (first.T @ up_group)
    net["group_bias"] += step * up_group.sum(axis=0)
    net["member_bias"] += step * _sum_by(group, up_member, GROUPS)
    net["given"] += step * _sum_by(group, up_second, GROUPS)
    # Rare contexts see few rows of a batch: their steps are not averaged over it.
    for table, seen in zip(net["context"], around):
        table += np.float32(RATE / 64) * np.clip(_sum_by(seen, up_first, CONTEXTS + 1), -8, 8)


def _sum_by(keys: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    width = rows.shape[1]
    places = (keys[:, None] * width + np.arange(width)).ravel()
    return np.bincount(places, rows.ravel(), size * width).reshape(size, width).astype(np.float32)


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Per offset the contexts beside all words of ``texts``, given as
    contexts, and the words' tokens."""
    border = np.full(2, BORDER)
    line = np.concatenate([border, *(part for text in texts for part in (text, border))])
    places = np.flatnonzero(line != BORDER)
    return np.stack([line[places + o] for o in OFFSETS]), tokens_of(line[places])


def _blocks(texts: Iterator[Sequence], tokens: int = 16 * BATCH) -> Iterator[list[Sequence]]:
    """Texts in lists of about ``tokens`` tokens."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= tokens:
            yield block
            block, size = [], 0
    if block:
        yield block


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts as ``contexts``, unsigned 16-bit numbers, under their ``key``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts = [vocabulary.encode(split(text)).astype(np.uint16).tobytes() for text in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(contexts, pa.binary())], ["key", "contexts"])

    return docs.select("key", "text").mapInArrow(run, "key long, contexts binary")


def train(docs: DataFrame, vocabulary: Vocabulary, counts: np.ndarray) -> Parameters:
    """The network after ROUNDS rounds over different parts of ``docs``."""
    net = initial(1 + counts)
    names = [name for name in net if name != "context"]
    # Both the number of parts and their size grow with the documents.
    parts = math.ceil((counts.sum() / 1e6) ** (2 / 3)) or 1
    keyed = docs.select("text", F.xxhash64("doc_id", "text").alias("key"))
    for number in range(ROUNDS):
        start = net

        def run(batches):
            own, tokens_seen = {k: v.copy() for k, v in start.items()}, 0
            times = np.zeros((len(OFFSETS), CONTEXTS + 1))
            texts = (np.frombuffer(text, np.uint16).astype(np.int64) for batch in batches for text in utf8(batch["contexts"]))
            for block in _blocks(texts):
                around, tokens = windows(block)
                order = np.random.default_rng(len(tokens)).permutation(len(tokens))
                for at in range(0, len(order), BATCH):
                    part = order[at : at + BATCH]
                    learn(own, around[:, part], tokens[part])
                tokens_seen += len(tokens)
                times += [np.bincount(seen, minlength=CONTEXTS + 1) for seen in around]
            shared = [tokens_seen * own[k].ravel().astype(np.float64) for k in names]
            return np.concatenate([[tokens_seen], *shared, times.ravel(), (own["context"] * times[..., None]).ravel()])

        part = encode(keyed.where(F.pmod("key", F.lit(ROUNDS)) == number), vocabulary)
        total = partition_sum(part.repartition(parts, "key").sortWithinPartitions("key"), run, np.float32)
        if total is not None and total[0]:
            ends = np.cumsum([1, *[net[k].size for k in names], len(OFFSETS) * (CONTEXTS + 1)])
            _, *sums, times, contexts = np.split(total, ends)
            times = times.reshape(len(OFFSETS), CONTEXTS + 1, 1)
            means = {k: (v / total[0]).reshape(net[k].shape).astype(np.float32) for k, v in zip(names, sums)}
            seen = contexts.reshape(net["context"].shape) / np.maximum(times, 1)
            net = {"context": np.where(times > 0, seen, net["context"]).astype(np.float32), **means}
    return net


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n_tokens``, ``log_likelihood``, the sum of
    its tokens' log-probabilities, and ``per_token``, their mean.

    Equal rows stored in any way get equal scores, but for rounding.  Null or
    empty text has no tokens, a sum of 0 and a null mean.  Repeated
    rows count, and are scored, each.
    """
    docs = docs.select("doc_id", "text")
    words = count_words(docs)
    vocabulary, counts = build_vocabulary(words)
    net = train(docs, vocabulary, counts)
    shared = np.zeros(TOKENS)
    shared[-BUCKETS:] = np.log(np.maximum(counts[-BUCKETS:], 1))
    common = F.col("n") >= F.lit(float(counts.sum() / COMMON))
    # Logarithms of counts; a word with a token of its own needs none.
    at_hand = {bytes(row.word): math.log(row.n) for row in words.where(common).collect()} | dict.fromkeys(vocabulary, 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(start, 1000) for whole in batches for start in range(0, whole.num_rows, 1000)):
            first = 0
            for block in _blocks(map(split, utf8(batch["text"]))):
                around, tokens = windows([vocabulary.encode(text) for text in block])
                logs = [predict(net, around[:, at : at + BATCH], tokens[at : at + BATCH])[0] for at in range(0, len(tokens), BATCH)]
                ends = np.cumsum([0, *map(len, block)])
                sums = np.diff(np.concatenate([[0.0], np.cumsum(np.concatenate([np.zeros(0), *logs]) - shared[tokens])])[ends])
                # No word holds a space, so these rows match none, and numbers spread them.
                names, times = [b" %d" % (first + i) for i in range(len(block))], [len(text) for text in block]
                rows = np.arange(first, first + len(block))
                sizes = []
                for i, text in enumerate(block):
                    sums[i] += sum(map(at_hand.get, text, repeat(0.0)))
                    rare = Counter(filterfalse(at_hand.__contains__, text))
                    names += rare.keys()
                    times += rare.values()
                    sizes.append(len(rare))
                rows = pa.array(np.concatenate([rows, np.repeat(rows, sizes)]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), batch["text_hash"].take(rows), pa.array(names, pa.binary()), pa.array(times, pa.int64()),
                     pa.array([*sums.tolist(), *[None] * (len(names) - len(block))], pa.float64())],
                    ["doc_id", "text_hash", "word", "n", "network"],
                )
                first += len(block)

    # A row per document with the network's part and that of common words, and one per document and rarer word.
    parts = docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(run, "doc_id long, text_hash long, word binary, n long, network double")
    # The logarithm of 1 is 0: words that occur once add nothing.
    known = words.where(~common & (F.col("n") > 1)).select("word", F.ln("n").alias("log_count"))
    parts = parts.join(known, "word", "left").where("network is not null or log_count is not null")
    sums = parts.groupBy("doc_id", "text_hash").agg(
        F.count("network").alias("rows"),
        F.max(F.when(F.col("network").isNotNull(), F.col("n"))).alias("n_tokens"),
        F.sum(F.coalesce("network", F.col("n") * F.col("log_count"))).alias("total"),
    )
    each = sums.select("doc_id", "n_tokens", (F.col("total") / F.col("rows")).alias("log_likelihood"), F.explode(F.sequence(F.lit(1), "rows")))
    return each.select("doc_id", "n_tokens", "log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")).alias("per_token"))
