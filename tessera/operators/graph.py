"""Property-graph queries on vertex and relationship DataFrames.

Vertices are ``(id, label, <properties>)``; relationships are
``(edge_id, src, dst, type)``, directed and typed. Traversals are expressed
as joins between a frontier and the relationship table, so the optimizer
can broadcast a small frontier and AQE can split a hub's skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


VERTEX_PROPERTIES = ["name", "city", "dob", "age", "location", "join_date"]
EDGE_COLUMNS = ["edge_id", "src", "dst", "type"]


def loaded_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Relationships whose two ends are both vertices; the rest are dropped."""
    ids = vertices.select("id")
    return (
        edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .select(*EDGE_COLUMNS)
    )


def relationships(pairs: DataFrame, rel_type: str, mutual: bool = False, id_col: str = "pair_id",
                  src_col: str = "src", dst_col: str = "dst") -> DataFrame:
    """Typed relationships from ``(pair_id, src, dst)`` rows.

    A mutual relationship type (such as a friendship) becomes two directed
    relationships. Ids are stable functions of the pair id, for every type:
    ``2 * id`` for the stated direction and ``2 * id + 1`` for the reverse one.
    """
    base = pairs.select(F.col(id_col).cast("long").alias("_id"), F.col(src_col).alias("src"),
                        F.col(dst_col).alias("dst"))
    if not mutual:
        return base.select((F.col("_id") * 2).alias("edge_id"), "src", "dst", F.lit(rel_type).alias("type"))
    both = F.array(
        F.struct((F.col("_id") * 2).alias("edge_id"), F.col("src"), F.col("dst")),
        F.struct((F.col("_id") * 2 + 1).alias("edge_id"), F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return base.select(F.inline(both)).withColumn("type", F.lit(rel_type))


def match_vertices(vertices: DataFrame, label: str, **props) -> DataFrame:
    """Vertices of ``label`` whose properties equal the given values exactly."""
    cond = F.col("label") == label
    for key, value in props.items():
        cond = cond & (F.col(key) == F.lit(value))
    return vertices.where(cond)


def users_named_like(vertices: DataFrame, vertex_id: int, label: str = "User") -> DataFrame:
    """Vertices of ``label`` whose name equals the name of ``vertex_id``.

    The name to match comes from a one-row lookup on the unique id, so the
    broadcast side has a proven size of at most one row. Null names never
    match.
    """
    target = vertices.where(F.col("id") == vertex_id).select(F.col("name").alias("_target"))
    return (
        vertices.where(F.col("label") == label)
        .join(F.broadcast(target), F.col("name") == F.col("_target"))
        .select("id", *VERTEX_PROPERTIES)
    )


def reach_ends(vertices: DataFrame, edges: DataFrame, start_id: int, rel_type: str = "FOLLOWS",
               start_label: str = "User") -> DataFrame:
    """Ids of vertices at the end of a 2- or 3-relationship directed path.

    Paths start at ``start_id`` (which must carry ``start_label``), use only
    relationships of ``rel_type``, and never use one relationship twice;
    vertices may repeat. Paths are never enumerated: each hop keeps, per
    frontier vertex, only what decides which next relationships are still
    allowed, so every intermediate result is bounded by the number of
    relationships rather than the number of paths.
    """
    rel = loaded_edges(vertices, edges).where(F.col("type") == rel_type).select("edge_id", "src", "dst")
    start = vertices.where((F.col("id") == start_id) & (F.col("label") == start_label)).select(F.col("id").alias("src"))

    # Hop 1: per first-hop vertex a, how many first relationships reach it
    # and the smallest and largest of their ids.
    first = (
        rel.join(start, "src", "left_semi")
        .groupBy(F.col("dst").alias("a"))
        .agg(F.count(F.lit(1)).alias("n1"), F.min("edge_id").alias("e1_lo"), F.max("edge_id").alias("e1_hi"))
    )
    # Hop 2: a relationship e2 out of a extends a first hop e1 != e2.
    e2 = F.col("edge_id")
    used = F.when((e2 == F.col("e1_lo")) | (e2 == F.col("e1_hi")), F.lit(1)).otherwise(F.lit(0))
    second = (
        rel.join(first, F.col("src") == F.col("a"))
        .select(e2.alias("e2"), F.col("dst").alias("b"), "n1", "e1_lo", "e1_hi",
                (F.col("n1") - used).alias("free_e1"))
        .where(F.col("free_e1") >= 1)
    )
    # Relationships every 2-path into b uses: e2 always, plus e1 when only
    # one first hop fits. A third hop out of b may use any other one.
    sole_e1 = (F.when(F.col("n1") == 1, F.col("e1_lo"))
               .when(F.col("e2") == F.col("e1_lo"), F.col("e1_hi")).otherwise(F.col("e1_lo")))
    uses = second.select("b", "e2", F.explode(
        F.when(F.col("free_e1") == 1, F.array(F.col("e2"), sole_e1)).otherwise(F.array(F.col("e2")))
    ).alias("e"))
    paths_into = second.groupBy("b").agg(F.count(F.lit(1)).alias("n_paths"))
    always_used = (
        uses.groupBy("b", "e").agg(F.count(F.lit(1)).alias("n"))
        .join(paths_into, "b").where(F.col("n") == F.col("n_paths")).select("b", "e")
    )
    frontier = paths_into.select(F.col("b").alias("src"))
    third = (
        rel.join(frontier, "src", "left_semi")
        .join(always_used.select(F.col("b").alias("src"), F.col("e").alias("edge_id")), ["src", "edge_id"], "left_anti")
        .select(F.col("dst").alias("id"))
    )
    return second.select(F.col("b").alias("id")).union(third).distinct()


def reach_names(vertices: DataFrame, edges: DataFrame, start_id: int, rel_type: str = "FOLLOWS",
                end_label: str = "User", exclude_direct: bool = False) -> DataFrame:
    """Distinct names of ``end_label`` vertices reached by 2 or 3 hops.

    With ``exclude_direct`` the start vertex and the targets of its own
    ``rel_type`` relationships are removed (by id) before names are taken.
    """
    ends = reach_ends(vertices, edges, start_id, rel_type)
    if exclude_direct:
        direct = (
            loaded_edges(vertices, edges)
            .where((F.col("type") == rel_type) & (F.col("src") == start_id))
            .select(F.col("dst").alias("id"))
            .union(vertices.where(F.col("id") == start_id).select("id"))
        )
        ends = ends.join(direct, "id", "left_anti")
    return (
        vertices.where(F.col("label") == end_label).join(ends, "id", "left_semi")
        .select("name").distinct()
    )


def triplets(vertices: DataFrame, edges: DataFrame, label: str = "User", directed: bool = False) -> DataFrame:
    """Every relationship between two ``label`` vertices, from both ends.

    A self-loop is listed once; with ``directed=True`` each relationship is
    listed once, from its source. Columns: u_id, u_name, edge_id, type,
    v_id, v_name.
    """
    ends = vertices.where(F.col("label") == label).select("id", "name")
    src = ends.select(F.col("id").alias("src"), F.col("name").alias("src_name"))
    dst = ends.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"))
    joined = edges.join(src, "src").join(dst, "dst")

    def side(u: str, v: str):
        return F.struct(F.col(u).alias("u_id"), F.col(f"{u}_name").alias("u_name"), F.col("edge_id"),
                        F.col("type"), F.col(v).alias("v_id"), F.col(f"{v}_name").alias("v_name"))

    if directed:
        both = F.array(side("src", "dst"))
    else:
        both = F.when(F.col("src") != F.col("dst"), F.array(side("src", "dst"), side("dst", "src"))) \
            .otherwise(F.array(side("src", "dst")))
    return joined.select(F.inline(both))


def sample_triplets(triples: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` triplets in (u_id, edge_id, v_id) order."""
    return triples.orderBy("u_id", "edge_id", "v_id").limit(n)


def detach_delete(vertices: DataFrame, edges: DataFrame, label: str | None = None,
                  predicate=None) -> tuple[DataFrame, DataFrame]:
    """Remove vertices of ``label`` (or matching ``predicate``, a boolean
    column; with neither, every vertex) and every relationship touching them.
    """
    if predicate is None:
        predicate = F.lit(True) if label is None else (F.col("label") == label)
    kept = vertices.where(~F.coalesce(predicate, F.lit(False)))
    return kept, loaded_edges(kept, edges)


def follow_suggestions(vertices: DataFrame, edges: DataFrame, most: int = 10, rel_type: str = "FOLLOWS", label: str = "User") -> DataFrame:
    """For every user the ``most`` accounts followed by most of those it follows.

    One row per ``user_id`` and ``suggested_id``, neither the user itself nor
    followed already, with the number of accounts that link them
    (``common_follows``) and the ``position`` from 1; ties go to the smaller id.
    Both are vertices of ``label``; who stands between may be any. Repeated
    relationships count once, self-loops never.

    Two-step paths are counted where they arise, before they are shuffled by
    user and account. An account that a large share of all users follows is a
    large key of one join, which Spark splits.
    """
    follows = loaded_edges(vertices, edges).where((F.col("type") == rel_type) & (F.col("src") != F.col("dst"))).select("src", "dst").distinct()
    users = vertices.where(F.col("label") == label).select("id")
    first = follows.join(users.withColumnRenamed("id", "src"), "src", "left_semi").select(F.col("src").alias("user_id"), F.col("dst").alias("between"))
    second = follows.join(users.withColumnRenamed("id", "dst"), "dst", "left_semi").select(F.col("src").alias("between"), F.col("dst").alias("suggested_id"))
    counted = first.join(second, "between").where("user_id != suggested_id").groupBy("user_id", "suggested_id").agg(F.count(F.lit(1)).alias("common_follows"))
    new = counted.join(follows.toDF("user_id", "suggested_id"), ["user_id", "suggested_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc("common_follows"), "suggested_id")
    return new.withColumn("position", F.row_number().over(best)).where(F.col("position") <= most)
