"""In-degree analytics over an edge DataFrame.

The two aggregates are hash aggregates with a partial (map-side) step, so a
hub target that receives a large share of all edges is pre-counted in every
task before the shuffle: only one row per (task, target) crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_degrees(edges: DataFrame, dst_col: str = "dst") -> DataFrame:
    """``(node, in_degree)``: edges per target; repeats and self-loops count."""
    return edges.groupBy(F.col(dst_col).alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """``(in_degree, node_count)``: how many targets have each in-degree."""
    return degrees.groupBy("in_degree").agg(F.count(F.lit(1)).alias("node_count"))


def sort_distribution(dist: DataFrame) -> DataFrame:
    """The distribution in ascending degree, sorted in a single task.

    A distribution is small by construction: k distinct in-degrees need at
    least 1 + 2 + ... + k = k(k+1)/2 edges, so k <= sqrt(2 x edges), about
    1.4 million rows for 10^12 edges. Sorting it in one task avoids the
    sampling job and extra stage of a range-partitioned sort.
    """
    return dist.coalesce(1).sortWithinPartitions("in_degree")


def graph_counts(dist: DataFrame) -> DataFrame:
    """One row ``(edges, nodes, entries)`` derived from the distribution.

    Counting from the distribution avoids a second scan of the edges:
    edges = sum(degree x count), nodes = sum(count), entries = rows.
    """
    return dist.agg(
        F.coalesce(F.sum(F.col("in_degree") * F.col("node_count")), F.lit(0)).cast("long").alias("edges"),
        F.coalesce(F.sum("node_count"), F.lit(0)).cast("long").alias("nodes"),
        F.count(F.lit(1)).alias("entries"),
    )


def lowest_degrees(dist: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` smallest degrees, ascending."""
    return dist.orderBy("in_degree").limit(n)


def highest_degrees(dist: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest degrees compared as numbers, descending."""
    return dist.orderBy(F.col("in_degree").desc()).limit(k)


def most_common_degrees(dist: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` degrees shared by most nodes; ties to the smaller degree."""
    return dist.orderBy(F.col("node_count").desc(), F.col("in_degree").asc()).limit(k)


def top_nodes(degrees: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-linked nodes; ties broken by node id ascending."""
    return degrees.orderBy(F.col("in_degree").desc(), F.col("node").asc()).limit(k)
