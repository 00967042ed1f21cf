"""A Merkle manifest of a dataset, which proves row by row that a copy is unchanged.

Every row is a leaf. The leaves of a group, in order, form a tree, and the roots of the groups
form one more. At each level nodes meet their siblings in a self-join on the sibling's place,
and the first node of each run emits the parent. A node has ``before`` and ``after``: the
digests of its siblings on either side, joined. These steps, from the leaf to the root, are the
row's proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

NODE = ("tree", "place", "size", "digest")


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row as hex text: each value after its length in bytes, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _parent(before: Column, digest: Column, after: Column) -> Column:
    return F.sha2(F.concat(before, digest, after), 256)


def folded(digest: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and the steps of its proof."""
    return F.aggregate(steps, digest, lambda node, step: _parent(step["before"], node, step["after"]))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all digests in a proof, from the leaf's siblings to the root's children."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _placed(rows: DataFrame, order: list[Column], path: str) -> DataFrame:
    """``rows`` with ``place``, their position in their ``tree`` by ``order``, and its ``size``.

    Rows are sorted over all partitions, so a large tree spans many. A row's place is that in
    its partition plus the tree's rows in the partitions before.
    """
    keys = [F.col("tree"), *order]
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path))
    written = rows.sparkSession.read.parquet(path).withColumn("_piece", F.shiftright("_at", 33))
    tree = Window.partitionBy("tree")
    earlier = F.sum("_rows").over(tree.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1))
    pieces = (written.groupBy("tree", "_piece").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
              .select("tree", "_piece", (F.col("_first") - F.coalesce(earlier, F.lit(0))).alias("_zero"),
                      F.sum("_rows").over(tree).alias("size")))
    return (written.join(pieces, ["tree", "_piece"]).withColumn("place", F.col("_at") - F.col("_zero"))
            .drop("_at", "_piece", "_zero"))


def _sibling(place: Column, shift: int, fanout: int) -> Column:
    """The place of the sibling ``shift`` slots on, counted round the run."""
    if fanout == 2:
        return place.bitwiseXOR(F.lit(1).cast("long"))
    slot = F.pmod(place, F.lit(fanout))
    return place - slot + F.pmod(slot + shift, F.lit(fanout))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    slot = F.pmod("place", F.lit(fanout))
    before, after = [], []
    joined = nodes
    for shift in range(1, fanout):
        others = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("digest").alias(f"_{shift}"))
        joined = joined.join(others, (F.col("tree") == F.col("_tree")) & (_sibling(F.col("place"), shift, fanout) == F.col("_place")),
                             "left").drop("_tree", "_place")
        before.append(F.when(slot + shift >= fanout, F.col(f"_{shift}")))
        after.append(F.when(slot + shift < fanout, F.col(f"_{shift}")))
    return joined.select(*nodes.columns, F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))


def _grow(nodes: DataFrame, folder: str, fanout: int) -> list[DataFrame]:
    """Every level of all trees, leaves first, each written before the next is built."""
    levels = []
    while True:
        largest = Observation()
        path = f"{folder}/level-{len(levels)}"
        _with_siblings(nodes, fanout).observe(largest, F.max("size").alias("size")).write.parquet(path)
        level = nodes.sparkSession.read.parquet(path)
        levels.append(level)
        if (largest.get["size"] or 0) <= 1:
            return levels
        nodes = level.where((F.col("size") > 1) & (F.pmod("place", F.lit(fanout)) == 0)).select(
            "tree", F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("size") / fanout).alias("size"),
            _parent(F.col("before"), F.col("digest"), F.col("after")).alias("digest"))


def _descend(levels: list[DataFrame], ends: DataFrame, fanout: int) -> DataFrame:
    """The leaves with their steps up to their tree's root and on through ``ends``.

    ``ends`` has one row for each ``tree``: ``steps`` beyond its root and columns to hand down.
    Steps are handed from parents to children, so few rows carry the long part of the way.
    """
    handed = [c for c in ends.columns if c not in ("tree", "steps")]
    above = None
    for level in reversed(levels):
        own = [c for c in level.columns if c not in ("before", "after")]
        found = level.where("size = 1").join(ends, "tree").select(*own, "steps", *handed)
        if above is not None:
            parents = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "steps", *handed)
            step = F.array(F.struct("before", "after"))
            found = found.unionByName(
                level.where("size > 1")
                .join(parents, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("place") / fanout) == F.col("_place")))
                .select(*own, F.concat(step, "steps").alias("steps"), *handed))
        above = found
    return above


def prove(leaves: DataFrame, group: str, order: list[str], folder: str, fanout: int = 2) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``steps``, the proof of their ``digest``.

    A tree holds the leaves of one ``group`` by ``order``, nulls first, then by digest, so
    repeated rows have neighbouring leaves. Groups are ordered as text, null first. Each run
    of ``fanout`` nodes has one parent; the last run may be shorter. All levels are written
    to ``folder``, which must be new. No leaves give no rows. Further columns of ``leaves`` are
    kept, but for any called subroot, root or steps.
    """
    others = [c for c in leaves.columns if c not in ("digest", "subroot", "root", "steps")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves.select(tree.alias("tree"), "digest", F.struct(*others).alias("row")).write.parquet(f"{folder}/leaves")
    rows = leaves.sparkSession.read.parquet(f"{folder}/leaves")
    levels = _grow(_placed(rows, [*[F.col("row")[c] for c in order], F.col("digest")], f"{folder}/sorted"),
                   f"{folder}/groups", fanout)
    roots = levels[0].select(*NODE)
    for level in levels[1:]:
        roots = roots.unionByName(level.select(*NODE))
    subroots = roots.where("size = 1").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top = _grow(_placed(subroots, [F.col("name")], f"{folder}/sorted-groups"), f"{folder}/top", fanout)
    root = top[-1].select("tree", F.array().cast("array<struct<before:string,after:string>>").alias("steps"),
                          F.col("digest").alias("root"))
    groups = _descend(top, root, fanout).select(F.col("name").alias("tree"), "steps", F.col("digest").alias("subroot"), "root")
    return _descend(levels, groups, fanout).select(*[F.col("row")[c].alias(c) for c in others], "digest", "subroot", "root", "steps")
