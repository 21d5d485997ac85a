"""The hash manifest against a plain hash tree."""

import pytest
from pyspark.sql import functions as F

from llm import corpus
from tickline.llm import merkle


def plain(found):
    return {(r.doc_id, r.leaf, r.subroot, r.root, tuple((p.before, p.after) for p in r.path)) for r in found}


@pytest.mark.parametrize("fanout,stored_every", [(2, 1), (2, 3), (3, 2), (16, 2)])
def test_proofs_of_all_documents(spark, fanout, stored_every):
    """Nulls in every column, a repeated id and repeated rows included."""
    rows = corpus.documents(n=70) + [(None, None, None, None, None, None, None), (1, "other text", "en", "a", 3, "", "")]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, corpus.SCHEMA).repartition(4)
    found = merkle.prove(merkle.build_manifest(docs, keep=["doc_id"], fanout=fanout, stored_every=stored_every)).collect()
    assert len(found) == len(rows)
    assert plain(found) == corpus.manifest(rows, fanout)


def test_every_source_has_one_document(spark):
    rows = [(i, "text", None, source, 0, "", "") for i, source in enumerate([None, "", "é", "z", "-"])]
    docs = spark.createDataFrame(rows, corpus.SCHEMA)
    for some in (rows, rows[:1]):
        found = merkle.prove(merkle.build_manifest(docs.where(F.col("doc_id") < len(some)), keep=["doc_id"])).collect()
        assert plain(found) == corpus.manifest(some, 16)


def test_altered_texts_are_found(spark):
    rows = corpus.documents(n=60)
    docs = spark.createDataFrame(rows, corpus.SCHEMA)
    altered = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("."))).otherwise(F.col("text"))
    found = merkle.audit_copy(docs.withColumn("received_text", altered)).collect()
    assert {r.doc_id: r.verified for r in found} == {d: d % 2 == 1 or text is None for d, text, *_ in rows}
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_nothing_to_hash(spark):
    docs = spark.createDataFrame([], corpus.SCHEMA).withColumn("received_text", F.lit("x"))
    assert merkle.audit_copy(docs).collect() == []
