"""A Merkle manifest of a data set: one digest for all of it, and a short
proof for every document.

Each source has a tree over its documents in the order of their ids, and one
more tree joins the sources' roots.  A node is the digest of up to ``fanout``
consecutive nodes below it.  Only every ``stored_every``-th level is written.
A proof needs the levels between as well: all leaves of an aligned subtree
meet in one task, which hashes the missing nodes again from the stored ones
below, emits each leaf's siblings and forgets them.

A subtree has at most ``fanout ** stored_every`` stored nodes at its foot, so
no task depends on how many documents a source has.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The digests left and right of a node among its parent's children.
PATH = "array<struct<before:string,after:string>>"


class Manifest(NamedTuple):
    """Stored levels, leaves first, of the sources' trees and of the tree
    that joins their roots.  The last level of each holds one root a tree."""

    sources: list[DataFrame]
    joined: list[DataFrame]
    fanout: int
    stored_every: int


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """The digest of a document's fields: each as its length in bytes, a
    colon and its text, or ``-`` where it is null."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(framed, fields))


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, keep: Sequence[str] = (), fanout: int = 16, stored_every: int = 2
) -> Manifest:
    """Hashes ``docs`` and writes the manifest's stored levels.

    Null is a source of its own, before all others, and null ids come first.
    Rows that repeat an id are leaves each, in the order of their digests.
    Columns named in ``keep`` stay with the leaves.
    """
    # A text key that orders like the source, with null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"), F.col("doc_id").alias("order"), leaf_digest(*map(F.col, fields)).alias("node"),
        F.struct(F.lit(0).alias("_"), *keep).alias("row"),
    )
    sources = _levels(leaves, fanout, stored_every)
    roots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("order"), "node", F.struct("tree").alias("row"))
    return Manifest(sources, _levels(roots, fanout, stored_every), fanout, stored_every)


def _levels(leaves: DataFrame, fanout: int, stored_every: int) -> list[DataFrame]:
    levels = [_placed(materialize(leaves, "leaves"))]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        subtrees = _subtrees(levels[-1], fanout, stored_every)
        top = subtrees.select("tree", F.col(f"size{stored_every}").alias("size"), F.col("subtree").alias("at"), F.get(f"nodes{stored_every}", F.lit(0)).alias("node"))
        levels.append(materialize(top, "level"))
    return levels


def _placed(leaves: DataFrame) -> DataFrame:
    """Adds each leaf's place ``at`` in its tree and the tree's ``size``.

    The rows are dealt into ranges and numbered there; a running sum over one
    row per range and tree gives the number of leaves in earlier ranges.
    """
    keys = ["tree", "order", "node"]
    numbered = materialize(
        leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("number", F.monotonically_increasing_id()), "ranges"
    ).withColumn("part", F.shiftright("number", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = materialize(
        numbered.groupBy("part", "tree").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("rows"))
        .select("part", "tree", "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("base"), F.sum("rows").over(tree).alias("size")),
        "runs",
    )
    return numbered.join(runs, ["part", "tree"]).select("tree", "size", (F.col("base") + F.col("number") - F.col("first")).alias("at"), "node", "row")


def _subtrees(level: DataFrame, fanout: int, stored_every: int) -> DataFrame:
    """One row per aligned subtree: its stored nodes ``nodes0`` in order, with
    their ``rows`` if they have any, and the levels hashed from them up to
    ``nodes{stored_every}``.  ``size{k}`` is the tree's width at that level; a
    tree that is down to one node has found its root and stays as it is."""
    node = F.struct(*[c for c in ("at", "node", "row") if c in level.columns])
    found = (
        level.groupBy("tree", F.floor(F.col("at") / fanout**stored_every).alias("subtree"))
        .agg(F.first("size").alias("size0"), F.sort_array(F.collect_list(node)).alias("stored"))
        .withColumn("nodes0", F.col("stored.node"))
    )
    for k in range(stored_every):
        found = found.withColumn(
            f"nodes{k + 1}", F.when(F.col(f"size{k}") > 1, _parents(F.col(f"nodes{k}"), fanout)).otherwise(F.col(f"nodes{k}"))
        ).withColumn(f"size{k + 1}", F.ceil(F.col(f"size{k}") / fanout))
    return found


def _parents(nodes: Column, fanout: int) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / fanout).cast("int") - 1)
    return F.transform(runs, lambda run: digest(F.array_join(F.slice(nodes, run * fanout + 1, F.lit(fanout)), "")))


def _descend(levels: list[DataFrame], above: DataFrame, fanout: int, stored_every: int) -> DataFrame:
    """Proofs of all leaves, from the roots down.  ``above`` has a ``path``
    for each root, and other columns that go with its whole tree."""
    others = [c for c in above.columns if c not in ("tree", "at", "path")]
    for level in reversed(levels[:-1]):
        subtrees = _subtrees(level, fanout, stored_every).join(above.withColumnRenamed("at", "subtree"), ["tree", "subtree"])

        def siblings(i: Column, k: int) -> Column:
            nodes, place = F.col(f"nodes{k}"), F.floor(i / fanout**k).cast("int")
            left = place % fanout
            return F.when(F.col(f"size{k}") > 1, F.struct(
                F.array_join(F.slice(nodes, place - left + 1, left), "").alias("before"),
                F.array_join(F.slice(nodes, place + 2, fanout - 1 - left), "").alias("after"),
            ))

        def proved(stored: Column, i: Column) -> Column:
            own = F.filter(F.array(*[siblings(i, k) for k in range(stored_every)]), lambda step: step.isNotNull())
            return F.struct(stored.alias("leaf"), own.cast(PATH).alias("own"))

        rows = subtrees.select("tree", "path", *others, F.explode(F.transform("stored", proved)).alias("proved"))
        above = rows.select("tree", "proved.leaf.*", F.concat("proved.own", "path").alias("path"), *others)
    return above


def prove(manifest: Manifest) -> DataFrame:
    """Every document's ``leaf``, ``subroot`` (of its source), ``root`` (of
    all) and ``path``, the siblings on the way from leaf to root, with the
    columns that the manifest keeps."""
    steps = manifest.fanout, manifest.stored_every
    none = F.array().cast(PATH)
    top = manifest.joined[-1].select("tree", "at", F.col("node").alias("root"), none.alias("path"), *_row(manifest.joined))
    sources = _descend(manifest.joined, top, *steps)
    roots = manifest.sources[-1].select("tree", "at", F.col("node").alias("subroot"), *_row(manifest.sources))
    above = roots.join(sources.select(F.col("row.tree").alias("tree"), "root", "path"), "tree")
    found = _descend(manifest.sources, above, *steps)
    return found.select("row.*", F.col("node").alias("leaf"), "subroot", "root", "path").drop("_")


def _row(levels: list[DataFrame]) -> list[Column]:
    """With a single level the roots are the leaves, whose rows go along."""
    return [F.col("node"), F.col("row")] if len(levels) == 1 else []


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def path_digest(path: Column) -> Column:
    """One digest of all siblings of a path, in order."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def audit_copy(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Checks texts as another party received them against the manifest of
    ``docs``: per document ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256``, the ``folded_root`` that the text in column
    ``received`` leads to with the document's proof, and ``verified``."""
    copy = leaf_digest(*[F.col(received if field == "text" else field) for field in FIELDS])
    docs = docs.select(*FIELDS, copy.alias("copy"))
    found = prove(build_manifest(docs, keep=["doc_id", "copy"]))
    return found.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), fold(F.col("copy"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
