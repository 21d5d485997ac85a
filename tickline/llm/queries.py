"""Jobs over a folder of tables: each applies one operator to its whole
table.  Every function takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.lines import dedup_lines
from tickline.llm.masked_lm import pseudo_likelihood
from tickline.llm.mixing import mix_sources
from tickline.llm.near_dup import near_duplicates
from tickline.llm.packing import pack, piece_checksums
from tickline.llm.phrases import collocations
from tickline.llm.pieces import decode_pieces, encode_pieces
from tickline.llm.quality import score_quality
from tickline.llm.rules import apply_rules
from tickline.llm.secrets import find_secrets, span_text
from tickline.llm.top_k import top_k


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels a model may learn from; every third document, by the
    checksum of its id, is held out."""
    return labels.where(~held_out())


def held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is of high quality."""
    scores = score_quality(read(spark, tables_dir, "documents"), training_labels(read(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with at least 85% of their three-word shingles in common."""
    groups = near_duplicates(read(spark, tables_dir, "documents"), words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mix = mix_sources(read(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without lines that many documents share."""
    clean = dedup_lines(read(spark, tables_dir, "documents"))
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures and the verdict on each document and its host."""
    checked = apply_rules(read(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return checked.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule_failed", "host_rate"
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences of equal length, one row per piece."""
    pieces = piece_checksums(pack(read(spark, tables_dir, "documents"), rank_file()))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "boundary")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors most similar to every hundredth one."""
    return top_k(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return pseudo_likelihood(read(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, by kind."""
    found = find_secrets(read(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = span_text("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(known.cast("binary"), 256).alias("base_sha256"), span_text("spans").alias("spans"), count(3).alias("n_random"),
    )


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and the text they decode to, as
    digests, with a checksum of the bytes that each piece covers."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read(spark, tables_dir, "documents"), model)
    digests = encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids",
        F.crc32("spans").alias("spans_crc32"),
    )
    decoded = decode_pieces(digests, model)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"), "spans_crc32")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read(spark, tables_dir, "documents"))
