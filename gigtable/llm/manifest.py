"""A Merkle manifest of a dataset: one digest for all documents, and short proofs for each of them.

Every document is a leaf. The leaves of a source form a tree in which runs of ``FANOUT`` neighbours
have one parent, and the sources' roots form a last tree of the same kind. Only every ``KEPT``-th level
is stored. A proof needs the other levels too; they are computed again for one stored node and all
stored nodes under it, and dropped once the proofs of these are written.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.window import Window as W

from gigtable.sources.tables import materialize

FANOUT = 16
KEPT = 3
SPAN = FANOUT ** KEPT  #: stored nodes under one stored node
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: From the node upwards: digests of the nodes before and after it in its run.
PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its number of bytes, a colon and its text; a null is ``-``."""
    part = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return F.sha2(F.concat(*[part(v.cast("string")) for v in values]), 256)


def levels_above(nodes: list[str], size: int) -> list[list[str]]:
    """``nodes`` and the levels over them, up to the next stored one or the root of a tree with ``size`` nodes on this level."""
    levels = [nodes]
    while len(levels) <= KEPT and size > 1:
        below, size = levels[-1], -(-size // FANOUT)
        levels.append([sha256("".join(below[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``at``, their place in their ``tree`` by ``order``, from 0, and ``size``, the number of nodes in it.

    Rows are sorted over all tasks by ranges; a tree's places continue from one range to the next, so
    a tree may be of any size.
    """
    row = F.monotonically_increasing_id()
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", row)
    placed = materialize(ranges.withColumn("range", F.shiftright("row", 33)), "nodes")
    first = placed.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = W.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = first.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return placed.join(starts, ["tree", "range"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "range", "shift")


def subtrees(nodes: DataFrame, columns: list[str]) -> DataFrame:
    """(tree, size, top, nodes): the stored nodes under each node of the next stored level, with ``columns``, in order."""
    group = nodes.groupBy("tree", "size", F.floor(F.col("at") / SPAN).alias("top"))
    return group.agg(F.sort_array(F.collect_list(F.struct("at", *columns))).alias("nodes"))


def next_stored(nodes: DataFrame) -> DataFrame:
    """The next stored level (tree, size, at, digest) over ``nodes``."""
    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [levels_above(row, size)[-1][0] for row, size in zip(batch.column("digests").to_pylist(), batch.column("size").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("size"), batch.column("top"), pa.array(digests, pa.string())], ["tree", "size", "at", "digest"])

    tops = subtrees(nodes, ["digest"]).select("tree", "size", "top", F.col("nodes.digest").alias("digests")) \
        .mapInArrow(climb, "tree string, size long, at long, digest string")
    return tops.withColumn("size", F.ceil(F.col("size") / SPAN))


@dataclass
class Forest:
    """Trees of digests: ``stored`` levels (tree, size, at, digest) from the leaves up, and (tree, root) of each tree."""

    stored: list[DataFrame]
    roots: DataFrame


def grow(leaves: DataFrame, order: list[str]) -> Forest:
    """The trees over ``leaves`` (tree, digest, further columns), each sorted by ``order``."""
    stored = [materialize(numbered(leaves, order), "leaves")]
    largest = stored[0].agg(F.max("size")).first()[0] or 0
    while largest > 1:
        stored.append(materialize(next_stored(stored[-1].where("size > 1")), "level"))
        largest = -(-largest // SPAN)
    tops = stored[0].where("size = 1").select("tree", F.col("digest").alias("root"))
    for level in stored[1:]:
        tops = tops.unionByName(level.where("size = 1").select("tree", F.col("digest").alias("root")))
    return Forest(stored, tops)


def prove(forest: Forest, above: DataFrame) -> DataFrame:
    """Every leaf of ``forest`` with its columns, the ``root`` of its tree, and ``proof``.

    ``above`` (tree, root, proof) has the proofs of the trees' roots, with which those of the leaves end.
    """
    def siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                nodes, rest = row.column("nodes").flatten(), row.column("proof")[0].as_py()
                levels = levels_above(nodes.field("digest").to_pylist(), row.column("size")[0].as_py())[:-1]
                left, right = [], []
                for at in range(len(nodes)):
                    for level in levels:
                        run = at // FANOUT * FANOUT
                        left.append("".join(level[run:at]))
                        right.append("".join(level[at + 1:run + FANOUT]))
                        at //= FANOUT
                    left += [s["left"] for s in rest]
                    right += [s["right"] for s in rest]
                steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
                ends = pa.array([n * (len(levels) + len(rest)) for n in range(len(nodes) + 1)], pa.int32())
                same = pa.array([0] * len(nodes))
                yield pa.RecordBatch.from_arrays([row.column("tree").take(same), row.column("root").take(same), *nodes.flatten(), pa.ListArray.from_arrays(ends, steps)],
                                                 ["tree", "root", *(f.name for f in nodes.type), "proof"])

    ended = above.select("tree", F.lit(True).alias("ended"), F.lit(0).cast("long").alias("top"), "root", "proof")
    tops = ended
    for depth, nodes in reversed(list(enumerate(forest.stored))):
        columns = ["digest"] if depth else [c for c in nodes.columns if c not in ("tree", "size", "at")]
        schema = above.select("tree", "root").schema
        for f in nodes.select("at", *columns).schema:
            schema = schema.add(f)
        groups = subtrees(nodes, columns).withColumn("ended", F.col("size") == 1)
        found = groups.join(tops, ["tree", "ended", "top"]).select("tree", "root", "size", "nodes", "proof").mapInArrow(siblings, schema.add("proof", DataType.fromDDL(PROOF)))
        if depth:
            below = materialize(found.select("tree", F.lit(False).alias("ended"), F.col("at").alias("top"), "root", "proof"), "proofs")
            tops = ended.unionByName(below)
    return found.drop("at")


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf upwards, each run from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def document_proofs(docs: DataFrame, received: str | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, its digest ``leaf``, the ``subroot`` of its source, the ``root`` of all, and its ``proof``.

    ``docs`` has doc_id, source, lang, n_chars and text; other columns are ignored. Leaves are in order of doc_id, nulls
    first, then of their digests, so repeated rows are neighbours; sources are in order, null first. With ``received``, a
    column that holds each text as it is now, ``now`` is the digest of the row with that text. No rows give no rows.
    """
    leaf = leaf_digest(*map(F.col, FIELDS))
    columns = {"digest": leaf}
    if received:
        changed = leaf_digest(*map(F.col, FIELDS[:-1]), F.col(received))
        columns["now"] = F.when(F.col(received).eqNullSafe(F.col("text")), F.col("digest")).otherwise(changed)
    # The empty name is free for the null source, and sorts first.
    named = docs.withColumn("tree", F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")))
    for name, digest in columns.items():
        named = named.withColumn(name, digest)
    sources = grow(materialize(named.select("tree", "doc_id", *columns), "digests"), ["doc_id", "digest"])
    whole = grow(sources.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), ["name"])
    start = whole.roots.withColumn("proof", F.array().cast(PROOF))
    subroots = materialize(prove(whole, start).select(F.col("name").alias("tree"), F.struct(F.col("digest").alias("subroot"), "root").alias("root"), "proof"), "subroots")
    return prove(sources, subroots).select("doc_id", F.col("digest").alias("leaf"), "root.*", "proof", *list(columns)[1:])


def verified_documents(docs: DataFrame, received: str) -> DataFrame:
    """Per row of ``docs`` whether the text in column ``received`` is the one in the manifest of ``docs``.

    folded_root is what that text's digest and the row's proof lead to; it is ``root`` only for an unchanged row.
    proof_sha256 stands for the whole proof. See ``document_proofs`` for the columns and for odd rows.
    """
    proofs = document_proofs(docs, received)
    checked = proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), folded_root(F.col("now"), F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
