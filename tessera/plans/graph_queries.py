"""Property-graph queries over the social tables.

``social_users`` holds vertices (users and groups with their properties)
and ``social_edges`` typed, directed relationships. Each query function
takes ``(spark, tables_dir)``; the graph is the loaded one: relationships
whose two ends are vertices. The ``*_SQL`` constants state the same results
in SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import graph
from tessera.plans.workspace import new_job_folder, read_table
from tessera.sources.graph_store import GraphStore, as_vertices

START_ID = 1
REMOVED_LABEL = "Group"
SAMPLE_SIZE = 50


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (as_vertices(read_table(spark, tables_dir, "social_users")),
            read_table(spark, tables_dir, "social_edges"))


def load_social_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clear a graph store, load the social graph, return its relationships."""
    store = GraphStore(spark, new_job_folder(spark, "social-graph"))
    store.load(*_tables(spark, tables_dir))
    return store.edges()


def match_users(spark: SparkSession, tables_dir: str, vertex_id: int = START_ID) -> DataFrame:
    """Users whose name equals the name of ``vertex_id`` exactly."""
    vertices, _ = _tables(spark, tables_dir)
    return graph.users_named_like(vertices, vertex_id)


def indirect_follow_reach(spark: SparkSession, tables_dir: str, start_id: int = START_ID) -> DataFrame:
    """Names of users at the end of a 2- or 3-hop FOLLOWS path from the start."""
    vertices, edges = _tables(spark, tables_dir)
    return graph.reach_names(vertices, edges, start_id)


def indirect_only_reach(spark: SparkSession, tables_dir: str, start_id: int = START_ID) -> DataFrame:
    """As ``indirect_follow_reach`` without the start and its direct follows."""
    vertices, edges = _tables(spark, tables_dir)
    return graph.reach_names(vertices, edges, start_id, exclude_direct=True)


def follow_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every user the ten accounts that most of those it follows follow."""
    return graph.follow_suggestions(*_tables(spark, tables_dir))


def undirected_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    vertices, edges = _tables(spark, tables_dir)
    return graph.triplets(vertices, edges)


def triplet_sample(spark: SparkSession, tables_dir: str, n: int = SAMPLE_SIZE) -> DataFrame:
    return graph.sample_triplets(undirected_triplets(spark, tables_dir), n)


def detach_delete_vertices(spark: SparkSession, tables_dir: str, label: str = REMOVED_LABEL) -> DataFrame:
    """Load the graph, detach-delete every vertex of ``label``, return the
    remaining relationships (the store keeps the remaining vertices)."""
    store = GraphStore(spark, new_job_folder(spark, "social-graph"))
    store.load(*_tables(spark, tables_dir))
    store.detach_delete(label)
    return store.edges()


# --- the same results in SQL ------------------------------------------------

LOADED_CTE = """loaded AS (
  SELECT edge_id, src, dst, type FROM social_edges
  WHERE src IN (SELECT id FROM social_users) AND dst IN (SELECT id FROM social_users)
)"""

LOAD_SOCIAL_GRAPH_SQL = f"WITH {LOADED_CTE} SELECT * FROM loaded"

MATCH_USERS_SQL = f"""SELECT id, name, city, dob, age, location, join_date FROM social_users
WHERE label = 'User' AND name = (SELECT name FROM social_users WHERE id = {START_ID})"""

_PATHS_CTE = f"""{LOADED_CTE}, f AS (SELECT edge_id, src, dst FROM loaded WHERE type = 'FOLLOWS'),
p1 AS (
  SELECT edge_id AS e1, dst AS n FROM f
  WHERE src = {START_ID} AND EXISTS (SELECT 1 FROM social_users WHERE id = {START_ID} AND label = 'User')
), p2 AS (
  SELECT p1.e1, f.edge_id AS e2, f.dst AS n FROM p1 JOIN f ON f.src = p1.n WHERE f.edge_id <> p1.e1
), p3 AS (
  SELECT f.dst AS n FROM p2 JOIN f ON f.src = p2.n WHERE f.edge_id <> p2.e1 AND f.edge_id <> p2.e2
), ends AS (SELECT n FROM p2 UNION SELECT n FROM p3)"""

INDIRECT_FOLLOW_REACH_SQL = f"""WITH {_PATHS_CTE}
SELECT DISTINCT v.name FROM social_users v JOIN ends ON v.id = ends.n WHERE v.label = 'User'"""

INDIRECT_ONLY_REACH_SQL = f"""WITH {_PATHS_CTE}
SELECT DISTINCT v.name FROM social_users v JOIN ends ON v.id = ends.n
WHERE v.label = 'User' AND v.id <> {START_ID}
  AND v.id NOT IN (SELECT dst FROM f WHERE src = {START_ID})"""

FOLLOW_SUGGESTIONS_SQL = f"""WITH {LOADED_CTE},
f AS (SELECT DISTINCT src, dst FROM loaded WHERE type = 'FOLLOWS' AND src <> dst),
u AS (SELECT id FROM social_users WHERE label = 'User'),
c AS (SELECT a.src AS user_id, b.dst AS suggested_id, count(*) AS common_follows FROM f a JOIN f b ON a.dst = b.src
  WHERE a.src <> b.dst AND a.src IN (FROM u) AND b.dst IN (FROM u) AND (a.src, b.dst) NOT IN (SELECT (src, dst) FROM f) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY common_follows DESC, suggested_id) AS position FROM c QUALIFY position <= 10"""

_TRIPLETS_CTE = """u AS (SELECT id, name FROM social_users WHERE label = 'User'),
t AS (
  SELECT e.edge_id, e.type, e.src, s.name AS sn, e.dst, d.name AS dn
  FROM social_edges e JOIN u s ON e.src = s.id JOIN u d ON e.dst = d.id
), triplets AS (
  SELECT src AS u_id, sn AS u_name, edge_id, type, dst AS v_id, dn AS v_name FROM t
  UNION ALL SELECT dst, dn, edge_id, type, src, sn FROM t WHERE src <> dst
)"""

UNDIRECTED_TRIPLETS_SQL = f"WITH {_TRIPLETS_CTE} SELECT * FROM triplets"

TRIPLET_SAMPLE_SQL = f"WITH {_TRIPLETS_CTE} SELECT * FROM triplets ORDER BY u_id, edge_id, v_id LIMIT {SAMPLE_SIZE}"

DETACH_DELETE_VERTICES_SQL = f"""SELECT edge_id, src, dst, type FROM social_edges
WHERE src IN (SELECT id FROM social_users WHERE label <> '{REMOVED_LABEL}')
  AND dst IN (SELECT id FROM social_users WHERE label <> '{REMOVED_LABEL}')"""
