"""How closely knit a link graph is around each node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans.workspace import settled


def neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Each pair of different linked nodes once, as ``a`` < ``b``."""
    return edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def local_clustering(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``neighbours``, ``triangles`` and ``clustering`` of every one of ``nodes``.

    Every pair is pointed from the node with fewer neighbours to the one with
    more. No node then points at more than about the square root of twice the
    number of pairs, a hub least of all, and each triangle is found once: at the pair
    whose two nodes both point at the third. Lists of neighbours stay as short as
    that, and no two neighbours of a hub are ever paired up.
    """
    # Numbers stand for the nodes, as they take less room in lists than names.
    degrees = settled(pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("neighbours"))
                      .withColumn("number", F.monotonically_increasing_id()))
    rank = lambda end: degrees.select(F.col("node").alias(end), F.struct("neighbours", "number").alias(f"rank_{end}"))
    ranked = pairs.join(rank("a"), "a").join(rank("b"), "b")
    pointed = ranked.select(F.least("rank_a", "rank_b")["number"].alias("low"), F.greatest("rank_a", "rank_b").alias("high"))
    above = settled(pointed.groupBy("low").agg(F.sort_array(F.collect_list("high")).alias("above")).select("low", F.col("above.number").alias("above")))
    # The third node of a triangle comes after the second in the list.
    after = F.expr("slice(above, place + 2, size(above))")
    closed = (above.select("low", "above", F.posexplode("above").alias("place", "high")).where("place + 1 < size(above)").select("low", "high", after.alias("after"))
              .join(above.select(F.col("low").alias("high"), F.col("above").alias("beyond")), "high")
              .select("low", "high", F.array_intersect("after", "beyond").alias("third")).where(F.size("third") > 0))
    corner = lambda number, count: F.struct(number.alias("number"), count.cast("long").alias("found"))
    corners = F.concat(F.array(corner(F.col("low"), F.size("third")), corner(F.col("high"), F.size("third"))),
                       F.transform("third", lambda number: corner(number, F.lit(1))))
    triangles = closed.select(F.inline(corners)).groupBy("number").agg(F.sum("found").alias("triangles"))
    n = F.col("neighbours")
    return (nodes.join(degrees.join(triangles, "number", "left"), "node", "left").na.fill(0, ["neighbours", "triangles"])
            .select("node", "neighbours", "triangles", F.when(n > 1, F.col("triangles") / (n * (n - 1) / 2)).otherwise(0.0).alias("clustering")))
