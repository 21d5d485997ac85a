"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a table that is
written out and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.lines import dedup_lines
from tickline.llm.mixing import mix_sources
from tickline.llm.near_dup import near_duplicates
from tickline.llm.packing import pack
from tickline.llm.quality import keep_quality
from tickline.llm.queries import rank_file, read, training_labels
from tickline.session import materialize


def high_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_quality(docs, training_labels(read(spark, tables_dir, "labels")))


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return dedup_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near
    duplicates.  Rows that repeat an id stay or go together."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: some not at all, others up
    to three times.  Rows that repeat an id follow their largest draw."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    taken = rows.join(copies, F.col("doc_id").eqNullSafe(F.col("id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of equal length, one row per piece of a document."""
    return pack(docs, rank_file())


STAGES = [
    ("quality classifier", high_quality),
    ("line deduplication", without_boilerplate),
    ("near-duplicate removal", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
