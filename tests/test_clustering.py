"""Triangles compared with a count over all triples of nodes."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tessera.operators.clustering import local_clustering, neighbour_pairs
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("edges", [
    [], [("a", "a")], [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("c", "a"), ("a", "c"), ("e", "e")],
    [(str(random.Random(k).randrange(25)), str(int(25 * random.Random(k + 999).random() ** 2))) for k in range(150)]])
def test_equals_brute_force(spark, edges):
    links = spark.createDataFrame(edges, "src string, dst string")
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    found = {r.node: (r.neighbours, r.triangles, r.clustering) for r in local_clustering(nodes, neighbour_pairs(links)).collect()}
    linked = {frozenset(e) for e in edges if e[0] != e[1]}
    around = {n: {m for p in linked if n in p for m in p - {n}} for e in edges for n in e}
    expected = {}
    for node, near in around.items():
        triangles = sum(frozenset(pair) in linked for pair in combinations(near, 2))
        expected[node] = (len(near), triangles, triangles / (len(near) * (len(near) - 1) / 2) if len(near) > 1 else 0.0)
    assert found.keys() == expected.keys()
    assert all(found[node] == pytest.approx(values) for node, values in expected.items())
