"""The hash tree compared with one folded by hand."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import tessera.llm.manifest as manifest


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _fold(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and each leaf's path."""
    paths, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 3, len(nodes))) for a in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [_hash("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_equals_a_tree_folded_by_hand(spark, monkeypatch, levels):
    # Small blocks make trees of several blocks, and of blocks of blocks.
    monkeypatch.setattr(manifest, "_LEVELS", levels)
    monkeypatch.setattr(manifest, "_BLOCK", 3**levels)
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "z": 31, "é": 28}
    rows = [(k % 29 if k else None, name, _hash(f"{name}{k}"), "own") for name, n in sizes.items() for k in range(n)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, root string")
    found = manifest.build_manifest(leaves).withColumn("again", manifest.fold_path(F.col("leaf"), F.col("path")))
    found = {r.leaf: r for r in found.withColumn("proof", manifest.path_hash(F.col("path"))).collect()}
    groups = {name: sorted((r for r in rows if r[1] == name), key=lambda r: (r[0] is not None, r[0], r[2])) for name in sizes}
    trees = {name: _fold([r[2] for r in group]) for name, group in groups.items()}
    root, above = _fold([trees[name][0] for name in sizes])
    assert len(found) == len(rows)
    for (name, group), upper in zip(groups.items(), above):
        for row, path in zip(group, trees[name][1]):
            got = found[row[2]]
            assert (got.subroot, got.root, got.again) == (trees[name][0], root, root)
            assert [tuple(level) for level in got.path] == path + upper
            assert got.proof == _hash("".join(left + right for left, right in path + upper))


def test_row_hash_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([(1, None), (1, ""), (1, "-"), (1, "é"), (11, ""), (None, "1")], "a long, b string")
    found = [r[0] for r in rows.select(manifest.row_hash([F.col("a"), F.col("b")])).collect()]
    assert found == [_hash(t) for t in ("1:1-", "1:10:", "1:11:-", "1:12:é", "2:110:", "-1:1")]
    assert len(set(found)) == 6


def test_empty_table_and_a_changed_row(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert manifest.build_manifest(empty).collect() == []
    leaves = spark.createDataFrame([(k, "a", _hash(str(k))) for k in range(5)], "doc_id long, source string, leaf string")
    changed = manifest.build_manifest(leaves).select("root", manifest.fold_path(F.lit(_hash("other")), F.col("path")).alias("other"))
    assert all(r.root != r.other for r in changed.collect())
