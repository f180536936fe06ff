"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import settled


def components(pairs: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every id in ``pairs`` (columns ``a`` and
    ``b``, neither null); ``component`` is the smallest id it is linked to.

    Two steps alternate until nothing changes: every id joins its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Each keeps the components and no more pairs than before, long chains
    shorten geometrically, and an id with many neighbours is only ever met
    through an aggregate of their minimum and a join that Spark can split.
    """
    pairs = settled(pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        pairs = settled(small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p"))
                        .select("p.*").where("a != b").distinct())
        row = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if row == state:
            break
        state = row
    found = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionAll(found.select(F.col("component").alias("node"), "component").distinct())
