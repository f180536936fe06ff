"""A Merkle tree over a dataset, so that any document can be proved to belong.

Every document is a leaf. The leaves of a group (such as a source) stand in the
order of their keys; each run of three nodes becomes their common hash, level by
level, until one is left. The groups' hashes form a tree in the same way, whose
top is the root of the dataset. A document's path is what stands beside it on
each level up to the root: with it, the document's own hash gives the root
again, and after any change another value.

A tree is folded seven levels at a time, in blocks of 3**7 nodes. A block is
one window: on each level the nodes stand at fixed distances, so lag and lead
give a node's siblings, and the first of three takes on their common hash. A
block's hash is a node of the next seven levels. No task thus holds more of a
group than a block, however large the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text import settled

#: Nodes that become one, and levels that a block folds.
_RUN, _LEVELS = 3, 7
_BLOCK = _RUN**_LEVELS


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 of a row's values, as lower-case hex text. A value is written as
    its length in bytes, a colon and its text, a null as ``-``, so that no two
    different rows are written alike."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def path_hash(path: Column) -> Column:
    """SHA-256 of all hashes on a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` within their ``tree``, from 0, by ``order``.

    They are sorted over all tasks; only how many of a tree's nodes each task
    has must be known to number them."""
    ordered = settled(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                      .withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.spark_partition_id()))
    earlier = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = (ordered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
             .select("tree", "task", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("first")))
    return ordered.join(first, ["tree", "task"]).withColumn("place", F.col("at") - F.col("first")).drop("at", "task", "first")


def _fold_blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, node) with their ``block``, their ``path`` in it
    and its hash ``top``."""
    nodes = nodes.withColumn("block", F.floor(F.col("place") / _BLOCK)).withColumn("top", F.col("node"))
    whole = Window.partitionBy("tree", "block")
    block = whole.orderBy("place")
    # A tree of one block ends where one node is left; other blocks go all the way.
    nodes = nodes.withColumn("size", F.when(F.col("block") > 0, _BLOCK).otherwise(F.count(F.lit(1)).over(whole)))
    levels = [f"level{k}" for k in range(_LEVELS)]
    for k, level in enumerate(levels):
        step = _RUN**k
        slot = F.floor(F.col("place") / step) % _RUN
        there = (F.col("place") % step == 0) & (F.col("size") > step)
        beside = {f"after{d}": F.lead("top", d * step, "").over(block) for d in (1, 2)} | {f"before{d}": F.lag("top", d * step, "").over(block) for d in (1, 2)}
        pick = lambda mask, name: F.when(mask, F.col(name)).otherwise("")
        left = F.concat(pick(slot == 2, "before2"), pick(slot > 0, "before1"))
        right = F.concat(pick(slot < 2, "after1"), pick(slot == 0, "after2"))
        nodes = (nodes.withColumns(beside)
                 .withColumn(level, F.when(there, F.struct(left.alias("left"), right.alias("right"))))
                 .withColumn("top", F.when(there & (slot == 0), F.sha2(F.concat("top", "after1", "after2"), 256)).otherwise(F.col("top")))
                 .drop(*beside))
    # What stands beside a node stands beside every leaf below it.
    path = F.array_compact(F.array(*[F.last(level, ignorenulls=True).over(block) for level in levels]))
    return nodes.withColumns({"path": path, "top": F.first("top").over(block)}).drop("size", *levels)


def _fold_trees(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, node) with their ``path`` up to the hash ``top``
    of their tree."""
    folded = settled(_fold_blocks(nodes))
    if not folded.where("block > 0").limit(1).count():
        return folded.drop("block")
    above = _fold_trees(_tops(folded)).select("tree", F.col("place").alias("block"), F.col("path").alias("upper"), "top")
    return folded.drop("top").join(above, ["tree", "block"]).withColumn("path", F.concat("path", "upper")).drop("block", "upper")


def _tops(folded: DataFrame) -> DataFrame:
    """The blocks as nodes."""
    return folded.where(F.col("place") % _BLOCK == 0).select("tree", F.col("block").alias("place"), F.col("top").alias("node"))


def build_manifest(leaves: DataFrame, group: str = "source", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """The rows of ``leaves`` with ``subroot`` (the hash of their group),
    ``root`` (that of the dataset) and ``path``: on each level up to the root,
    the hashes ``left`` and ``right`` of the row's node, as one text each.

    Leaves stand in the order of ``key`` (equal keys by their hash), groups in
    that of their UTF-8 bytes, nulls first in both. Repeated rows are leaves of
    their own. Columns of the results' names are replaced; others stay.
    """
    rest = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    column = lambda c: F.col(f"`{c}`")
    named = leaves.select(
        F.coalesce(F.concat(F.lit("+"), column(group).cast("string")), F.lit("")).alias("tree"), column(key).alias("key"),
        column(leaf).alias("node"), F.struct(*[column(c) for c in rest]).alias("leaf_row"))
    folded = settled(_fold_blocks(_numbered(named, ["key", "node"])))
    groups = _fold_trees(_tops(folded))
    # The groups' hashes are the nodes of one more tree.
    tops = groups.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("node"))
    dataset = _fold_trees(_numbered(tops, ["group"])).select(F.col("group").alias("tree"), F.col("path").alias("last"), F.col("top").alias("root"))
    upper = groups.join(dataset, "tree").select(
        "tree", F.col("place").alias("block"), F.concat("path", "last").alias("upper"), F.col("top").alias("subroot"), "root")
    return (folded.drop("top").join(upper, ["tree", "block"])
            .select("leaf_row.*", "subroot", "root", F.concat("path", "upper").alias("path")))
