"""Merkle manifest of a dataset, and the proof that each row belongs to it.

Rows are the leaves of one tree for each source, whose roots are the leaves of a
tree over all sources.  A single proof would read its siblings on every level
from storage.  Here rows are handled in blocks of neighbouring leaves: a block
works out the nodes inside it, asks once for the few nodes above it that it
lacks, and puts together the proofs of all its rows from both.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import materialize
from .words import prepare

# Children of a node: one hexadecimal digit of a leaf's place for each level.
ARITY = 16
# Levels inside a block, which holds 16 ** 3 leaves.
BLOCK_LEVELS = 3
BLOCK_BITS = 4 * BLOCK_LEVELS
# The number of the tree over all sources; sources are numbered from 0.
TOP = -1
NODE = ["tree", "height", "level", "index", "digest"]


def leaf_digest(values: dict[str, Column]) -> Column:
    """Digest of a row: each value with its length in bytes before it, ``-`` for null."""
    text = [v.cast("string") for v in values.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in text]), 256)


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``place``, the position from 0 within the group, and ``size``,
    the rows of the group.  Groups are sorted in ranges over all tasks, and a small
    table says how many rows of a group lie in the ranges before."""
    ordered = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    ordered = materialize(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered_rows")
    part = F.shiftright("at", 33)
    starts = ordered.groupBy(*group, part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(*group, "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("size"))
    joined = ordered.withColumn("part", part).join(broadcast_if_small(starts, derived=True), [*group, "part"])
    return joined.withColumn("place", F.col("at") - F.col("first") + F.col("before")).drop("at", "part", "first", "before")


def height(size: str) -> Column:
    """Levels above the leaves until one node is left: the hexadecimal digits of the last place."""
    return F.when(F.col(size) > 1, F.length(F.hex(F.col(size) - 1))).otherwise(0)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_above(nodes: list[str], levels: int) -> list[list[str]]:
    """``nodes`` and the ``levels`` levels of nodes over them."""
    found = [nodes]
    for _ in range(levels):
        below = found[-1]
        found.append([_hash("".join(below[i:i + ARITY])) for i in range(0, len(below), ARITY)])
    return found


def _block_root(rows: pa.Table) -> pa.Table:
    first = rows.slice(0, 1).to_pylist()[0]
    levels = min(first["height"], BLOCK_LEVELS)
    root = levels_above(rows.sort_by("place").column("leaf").to_pylist(), levels)[-1]
    return pa.table({"tree": [first["tree"]], "height": pa.array([first["height"]], pa.int32()), "level": pa.array([levels], pa.int32()),
                     "index": [first["block"]], "digest": root})


def tree_nodes(nodes: DataFrame) -> DataFrame:
    """``nodes`` and all nodes above them, one level of all trees at a time."""
    found = nodes = materialize(nodes.select(*NODE), "nodes")
    while nodes.where("level < height").limit(1).count():
        digests = F.array_sort(F.collect_list(F.struct("index", "digest")))
        nodes = nodes.where("level < height").groupBy("tree", "height", (F.col("level") + 1).alias("level"), F.shiftright("index", 4).alias("index")).agg(
            F.sha2(F.array_join(F.transform(digests, lambda x: x["digest"]), ""), 256).alias("digest"))
        nodes = materialize(nodes, "nodes")
        found = found.unionAll(nodes)
    return found


def _missing(blocks: DataFrame, top_height: int) -> DataFrame:
    """Coordinates of the nodes above each block that its proofs need and the block can't derive."""
    steps = lambda tree, index, first, last: F.when(F.lit(first) < last, F.transform(F.sequence(F.lit(first), F.greatest(last - 1, F.lit(first))), lambda level: F.struct(
        tree.alias("of"), level.alias("level"), F.call_function("shiftright", index, (level - first) * 4).alias("own"))))
    none = F.expr("cast(array() as array<struct<of:bigint,level:int,own:bigint>>)")
    path = F.concat(F.coalesce(steps(F.col("tree"), F.col("block"), BLOCK_LEVELS, F.col("height")), none),
                    F.coalesce(steps(F.lit(TOP).cast("long"), F.col("tree"), 0, F.lit(top_height)), none))
    asked = blocks.select("tree", "block", F.explode(path).alias("p")).select("tree", "block", "p.*")
    first = F.col("own") - F.col("own") % ARITY
    return asked.withColumn("index", F.explode(F.sequence(first, first + ARITY - 1))).where("index <> own")


def _without(nodes: list[str], at: int) -> tuple[str, str]:
    """The other nodes of the run that holds ``at``: those before and those after it."""
    start = at - at % ARITY
    return "".join(nodes[start:at]), "".join(nodes[at + 1:start + ARITY])


def _prove(root: str, top_height: int):
    def prove(rows: pa.Table, fetched: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        tree_height = rows.column("height")[0].as_py()
        inside = levels_above(rows.column("leaf").to_pylist(), min(tree_height, BLOCK_LEVELS))
        # The siblings on each level above the block, shared by all its proofs.
        steps = [(False, x) for x in range(BLOCK_LEVELS, tree_height)] + [(True, x) for x in range(top_height)]
        around = {x: ["", ""] for x in steps}
        for x in fetched.sort_by("index").to_pylist():
            around[x["of"] == TOP, x["level"]][x["index"] > x["own"]] += x["digest"]
        above = [around[x] for x in steps]

        def fold(node: str, siblings: list) -> str:
            for before, after in siblings:
                node = _hash(before + node + after)
            return node

        subroot = fold(inside[-1][0], above[:max(tree_height - BLOCK_LEVELS, 0)])
        derived = fold(inside[-1][0], above)
        # Siblings from each inner node up to the root, built from the top down.
        tails = ["".join(before + after for before, after in above)]
        for nodes in reversed(inside[1:-1]):
            tails = ["".join(_without(nodes, i)) + tails[i // ARITY] for i in range(len(nodes))]
        proofs, folded = [], []
        for i, changed in enumerate(rows.column("changed").to_pylist()):
            own = "".join(_without(inside[0], i)) if len(inside) > 1 else ""
            proofs.append(_hash(own + tails[i // ARITY]))
            if changed is None:
                folded.append(derived)
            else:
                path = [_without(nodes, i >> 4 * level) for level, nodes in enumerate(inside[:-1])]
                folded.append(fold(changed, path + above))
        n = len(proofs)
        return pa.table([rows.column("doc_id"), rows.column("leaf"), pa.array([subroot] * n), pa.array([root] * n), pa.array(proofs),
                         pa.array(folded), pc.equal(pa.array(folded), root)],
                        ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])
    return prove


def prove_rows(docs: DataFrame, fields: list[str], received: dict[str, Column] | None = None, id_col: str = "doc_id",
               source_col: str = "source") -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for each row of ``docs``.

    ``fields`` are the columns that a leaf covers, in order.  ``received`` gives
    the values that have arrived for some of them; a row is ``verified`` when they
    lead to the manifest's root with the siblings of its leaf.  Leaves of a source
    ascend by id, null first, and rows equal in id by digest.  A null source comes
    before all others.  An empty table gives no rows.
    """
    prepare(docs.sparkSession)
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    values = {c: F.col(c) for c in fields}
    leaf = leaf_digest(values)
    changed = leaf_digest(values | received) if received else leaf
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).isNotNull().alias("named"),
                       F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), leaf.alias("leaf"), changed.alias("changed"))
    rows = rows.withColumn("changed", F.when(F.col("changed") != F.col("leaf"), F.col("changed")))
    group = ["named", "source"]
    rows = numbered(rows, group, ["doc_id", "leaf"])
    sources = materialize(numbered(rows.select(*group).distinct(), [], group).withColumnRenamed("place", "tree").withColumnRenamed("size", "trees"), "sources")
    rows = rows.join(broadcast_if_small(sources.drop("trees")), group).select(
        "doc_id", "leaf", "changed", "tree", "place", height("size").alias("height"), F.shiftright("place", BLOCK_BITS).alias("block"))
    rows = materialize(rows, "leaves")

    node = "tree long, height int, level int, index long, digest string"
    nodes = tree_nodes(rows.select("tree", "height", "block", "place", "leaf").groupBy("tree", "block").applyInArrow(_block_root, node))
    top_height = sources.agg(F.max(height("trees"))).first()[0] or 0
    subroots = nodes.where("level = height").select(F.lit(TOP).cast("long").alias("tree"), F.lit(top_height).alias("height"), F.lit(0).alias("level"),
                                                    F.col("tree").alias("index"), "digest")
    top = tree_nodes(subroots)
    root = top.where("level = height").select("digest").first()
    result = f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    if root is None:
        return spark.createDataFrame([], result)

    blocks = nodes.where(F.col("level") == F.least("height", F.lit(BLOCK_LEVELS))).select("tree", F.col("index").alias("block"), "height")
    stored = nodes.unionAll(top).select(F.col("tree").alias("of"), "level", "index", "digest")
    fetched = _missing(blocks, top_height).join(broadcast_if_small(stored, max_rows=500_000), ["of", "level", "index"])
    return rows.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(_prove(root[0], top_height), result)
