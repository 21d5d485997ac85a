"""Chat examples and vector search, on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickline.llm import chat, top_k


def test_examples_give_back_every_turn(spark):
    """Made-up turns that hold the template's own marks."""
    said = [r"\### Assistant: </turn> ok", "", "####\n\\", "</turn></turn>\n### user: x", None]
    rows = [(c, t, role, said[(c + t) % 5]) for c in range(6) for t, role in enumerate(["system", "user", "assistant", "a:b\\", "assistant", "user"][: c + 1])]
    rows.append((9, None, None, None))
    examples = chat.chat_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    for c in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == c]
        own = sorted((e for e in examples if e.conv_id == c), key=lambda e: e.example)
        assert chat.read_turns(own[-1].text) == turns
        replies = [chat.unescape(e.text[e.loss_start : e.loss_end]) for e in own if e.loss_end > e.loss_start or chat.read_turns(e.text)[-1][0] == "assistant"]
        assert replies == [text for role, text in turns if role == "assistant"]


@pytest.mark.parametrize("n,spread", [(7, 1.0), (900, 1.0), (900, 0.0)])
def test_search_is_exact(spark, n, spread):
    """Equal vectors, which tie, repeated rows and unusable ones included."""
    dice = np.random.default_rng(n)
    vectors = (dice.normal(size=(n, 12)) * spread + (np.arange(n)[:, None] % 5)) / 4
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1100, [1.0] * 11 + [float("nan")]), (1200, [None] * 12)]
    rows += rows[: n // 2]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k.top_k(table, F.col("vec_id") % 100 == 0).collect()}
    whole = np.floor(1024 * vectors).astype(np.int64)
    wanted = {}
    for q in range(0, n, 100):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(n), -scores)) if i != q][:10]
        wanted |= {(q, k + 1): (i, scores[i]) for k, i in enumerate(order)}
    assert found == wanted


def test_blocks_meet_once_without_a_broadcast(spark, monkeypatch):
    """Made-up blocks of two sizes; copies for the join must not be collected in one place."""
    monkeypatch.setattr(top_k, "QUERY_BLOCKS", 2)
    monkeypatch.setattr(top_k, "INDEX_PARTS", 3)
    name = lambda column: F.col("id").cast("string").cast("binary").alias(column)
    index = spark.range(11).select((F.col("id") % 2).alias("size"), name("ids"))
    queries = spark.range(7).select((F.col("id") % 2).alias("query_size"), name("query_ids"))
    met = top_k.meetings(index, queries)
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
    assert met.rdd.getNumPartitions() == 3 * 4
    pairs = [(int(r.ids), int(r.query_ids)) for r in met.collect()]
    assert sorted(pairs) == [(i, q) for i in range(11) for q in range(7) if i % 2 == q % 2]
