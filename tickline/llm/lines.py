"""Line deduplication across documents.

A line's key is the line without white space at either end and with A-Z
lower-cased.  A key of at least ``min_chars`` characters that occurs in at
least ``min_docs`` documents is boilerplate: its lines stay only in the
document with the largest id that holds it, and go everywhere else.

Keys travel as 128-bit digests with a document id, never as text.  Counting
aggregates before the shuffle, so a line in a third of all documents costs
one row per task, and the join back looks frequent keys up in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.hot_keys import join_facts
from tickline.llm.text import WHITE_SPACE, ascii_lower
from tickline.session import materialize


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, plus ``n_lines``
    (before) and ``n_dropped``.

    Null or empty text is one empty line and comes back as empty text.  Each
    row counts as a document; rows that repeat a ``doc_id`` with the same
    text get the same result, and so do rows with a null id, which sorts
    below all others.  Other columns pass through untouched, whatever their
    names; only ``n_lines`` and ``n_dropped`` replace columns of that name.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    text = F.coalesce("text", F.lit(""))

    def key(line):
        bare = ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))
        return F.when(F.char_length(bare) >= min_chars, F.unhex(F.md5(bare)))

    keyed = materialize(
        docs.select(
            F.col("doc_id").alias("id"),
            F.xxhash64(text).alias("digest"),
            F.transform(F.split(text, "\n"), key).alias("keys"),
        ),
        "line-keys",
    )
    frequent = materialize(
        keyed.select("id", F.explode(F.array_distinct("keys")).alias("key"))
        .where("key is not null")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("holders"), F.max("id").alias("keeper"))
        .where(F.col("holders") >= min_docs),
        "shared-lines",
    )
    lines_of = keyed.select("id", "digest", F.posexplode("keys").alias("line", "key")).where("key is not null")
    dropped = (
        join_facts(lines_of, frequent, "key", "holders")
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id", "digest")
        .agg(F.collect_set("line").alias("dropped_lines"))
    )
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("all_lines") - 1), F.col("dropped_lines"))
    joined = (
        docs.select("doc_id", "text", F.struct(*[c for c in columns if c != "text"]).alias("others"))
        .join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("digest")), "left")
        .withColumn("all_lines", lines)
        .withColumn("kept_lines", F.when(F.col("dropped_lines").isNotNull(), kept))
    )
    rebuilt = F.when(
        F.col("kept_lines").isNotNull(),
        F.array_join(F.transform("kept_lines", lambda i: F.get("all_lines", i)), "\n"),
    ).otherwise(text)
    return joined.select(
        *[rebuilt.alias("text") if c == "text" else F.col("others")[c].alias(c) for c in columns],
        F.size("all_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped_lines"), F.lit(0)).cast("long").alias("n_dropped"),
    )
