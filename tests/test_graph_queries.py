"""Graph queries agree with SQL on the tables and with brute force on
small made-up graphs (self-loops, repeated relationships, cycles)."""

from __future__ import annotations

import itertools
import random

import pytest

from tessera.operators import graph
from tessera.plans import graph_queries as q
from tests.oracle import assert_same, duck

CASES = [
    (q.load_social_graph, q.LOAD_SOCIAL_GRAPH_SQL, False),
    (q.match_users, q.MATCH_USERS_SQL, False),
    (q.indirect_follow_reach, q.INDIRECT_FOLLOW_REACH_SQL, False),
    (q.indirect_only_reach, q.INDIRECT_ONLY_REACH_SQL, False),
    (q.follow_suggestions, q.FOLLOW_SUGGESTIONS_SQL, False),
    (q.undirected_triplets, q.UNDIRECTED_TRIPLETS_SQL, False),
    (q.triplet_sample, q.TRIPLET_SAMPLE_SQL, True),
    (q.detach_delete_vertices, q.DETACH_DELETE_VERTICES_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql, ordered):
    tables = request.getfixturevalue(folder)
    assert_same(query(spark, tables), duck(tables), sql, ordered)


def _brute_force_ends(edges, start, lo=2, hi=3):
    out = {}
    for e in edges:
        out.setdefault(e[1], []).append(e)
    ends = set()

    def walk(node, used, depth):
        if lo <= depth <= hi:
            ends.add(node)
        if depth == hi:
            return
        for e in out.get(node, []):
            if e[0] not in used:
                walk(e[2], used | {e[0]}, depth + 1)

    walk(start, frozenset(), 0)
    return ends


def _vertices(spark, n):
    return spark.createDataFrame([(i, "User", f"u{i}") for i in range(n)], "id long, label string, name string")


def test_reuse_of_a_relationship_is_not_a_path(spark):
    v = _vertices(spark, 2)
    e = spark.createDataFrame([(1, 0, 1, "FOLLOWS"), (2, 1, 0, "FOLLOWS")], "edge_id long, src long, dst long, type string")
    assert {r.id for r in graph.reach_ends(v, e, 0).collect()} == {0}


@pytest.mark.parametrize("seed", range(6))
def test_reach_equals_path_enumeration(spark, seed):
    rnd = random.Random(seed)
    n = rnd.randint(3, 7)
    rows, eid = [], itertools.count(1)
    for _ in range(rnd.randint(4, 18)):
        a, b = rnd.randrange(n), rnd.randrange(n)
        rows.append((next(eid), a, b, "FOLLOWS"))
        if rnd.random() < 0.3:
            rows.append((next(eid), a, b, "FOLLOWS"))  # a repeated relationship
    rows.append((next(eid), 0, 0, "FOLLOWS"))  # a self-loop at the start
    v = _vertices(spark, n)
    e = spark.createDataFrame(rows, "edge_id long, src long, dst long, type string")
    got = {r.id for r in graph.reach_ends(v, e, 0).collect()}
    assert got == _brute_force_ends(rows, 0)


def test_triplets_list_each_side_once_and_self_loops_once(spark):
    v = _vertices(spark, 3)
    e = spark.createDataFrame([(1, 0, 1, "FRIENDS_WITH"), (2, 2, 2, "LIKED")], "edge_id long, src long, dst long, type string")
    rows = sorted((r.u_id, r.edge_id, r.v_id) for r in graph.triplets(v, e).collect())
    assert rows == [(0, 1, 1), (1, 1, 0), (2, 2, 2)]
