"""Approximate nearest neighbours by cosine, from balanced posting lists.

A bounded sample is halved again and again at the median of its widest
direction, which gives lists of even size; their means are the centroids. A
vector near a border goes to several lists. A query walks a graph that links
near centroids, keeps the lists whose centroid is not much farther than the
nearest one, and is compared exactly with all that these lists hold. Lists and
queries are dealt out in blocks of bounded size, so a list that holds a large
share of all vectors is the work of many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text import settled

#: Vectors and queries of one block, about.
_VECTORS, _QUERIES = 8192, 4096


@dataclass
class ListIndex:
    centroids: np.ndarray  # unit length
    links: np.ndarray  # near centroids of each, nearest first

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, degree: int = 12) -> ListIndex:
        parts = [sample]
        while len(parts) < lists and max(map(len, parts)) > 1:
            parts.sort(key=len)
            part = parts.pop()
            spread = part - part.mean(axis=0)
            axis = np.linalg.eigh(spread.T @ spread)[1][:, -1]
            order = np.argsort(spread @ axis, kind="stable")
            parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        centroids = np.array([_unit(p.mean(axis=0, keepdims=True))[0] for p in parts])
        near = np.argsort(-(centroids @ centroids.T), axis=1, kind="stable")[:, 1 : degree + 1]
        # A ring keeps the graph connected.
        ring = (np.arange(len(parts)) + 1) % len(parts)
        return cls(centroids, np.hstack([near, ring[:, None]]))

    def homes(self, vectors: np.ndarray, ratio: float, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows, lists): the nearest list of each vector, then further ones
        within ``ratio`` of its distance."""
        far = np.sqrt(np.maximum(2 - 2 * vectors @ self.centroids.T, 0))
        order = np.argsort(far, axis=1, kind="stable")[:, :most]
        near = np.take_along_axis(far, order, axis=1)
        return np.nonzero(near <= near[:, :1] * ratio)[0], order[near <= near[:, :1] * ratio]

    def probe(self, query: np.ndarray, ratio: float) -> np.ndarray:
        """Lists within ``ratio`` of the nearest centroid's distance, found by
        walking the graph from the best centroid seen so far."""
        seen = np.zeros(len(self.centroids), bool)
        far = np.full(len(self.centroids), np.inf)
        front = np.array([0])
        while len(front):
            seen[front] = True
            far[front] = np.sqrt(np.maximum(2 - 2 * self.centroids[front] @ query, 0))
            # Go on from every centroid near enough to be kept, or to lead to one.
            good = np.flatnonzero(far <= far[seen].min() * ratio * 1.1)
            front = np.unique(self.links[good])
            front = front[~seen[front]]
        return np.flatnonzero(far <= far.min() * ratio)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _assign(index: ListIndex, ratio: float, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(_matrix(batch.column(1)))
            if most:
                rows, lists = index.homes(unit, ratio, most)
            else:
                found = [index.probe(v, ratio) for v in unit]
                rows, lists = np.repeat(np.arange(len(found)), [len(f) for f in found]), np.concatenate(found)
            at = pa.array(rows)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(lists.astype(np.int32))], ["vec_id", "vector", "list"])

    return assign


def _compare(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and vectors.num_rows:
            ids, own = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            stored = _unit(_matrix(vectors.column("vector").combine_chunks()))[order]
            ids, first = np.unique(ids[order], return_index=True)
            asked = _unit(_matrix(queries.column("vector").combine_chunks()))
            for low in range(0, len(own), 512):
                score = asked[low : low + 512] @ stored.T
                if len(ids) < len(stored):  # repeated rows count once
                    score = np.maximum.reduceat(score, first, axis=1)
                score[own[low : low + 512, None] == ids] = -np.inf
                best = np.argsort(-score, axis=1, kind="stable")[:, :k]
                for row, at in enumerate(best):
                    at = at[np.isfinite(score[row, at])]
                    out["query_id"] += [int(own[low + row])] * len(at)
                    out["vec_id"] += ids[at].tolist()
                    out["score"] += score[row, at].tolist()
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()), "score": pa.array(out["score"], pa.float64())})

    return compare


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, list_size: int = 500, sample: int = 20_000,
                       border: float = 1.05, most_lists: int = 8, ratio: float = 1.18) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries`` (both
    with a long ``vec_id`` and an ``embedding`` array), other than the one with
    its own id: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    cosine in double precision. Ties go to the smaller id; fewer candidates
    give fewer rows.

    The centroids are fitted on at most ``sample`` vectors, ``list_size`` of
    them for each list; every vector is in
    a list, and in up to ``most_lists`` whose centroid is at most ``border``
    times as far as its nearest. A larger ``ratio`` searches more lists and
    finds more. Vectors that are null, zero, or have a null or non-finite
    component take no part, nor do rows without an id; repeated rows count
    once. All vectors must have the same number of components.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.transform("embedding", lambda x: x.cast("double"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select("vec_id", vector.alias("vector")).where("vec_id is not null and vector is not null").where(finite)
                .where(F.exists("vector", lambda x: x != 0)))

    spark = vectors.sparkSession
    stored, asked = usable(vectors), usable(queries)
    fitted = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").collect()
    if not fitted:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = ListIndex.fit(_unit(np.array([r.vector for r in fitted])), max(1, len(fitted) // list_size))
    schema = "vec_id long, vector array<double>, list int"
    stored = stored.mapInArrow(_assign(index, border, most_lists), schema)
    asked = settled(asked.mapInArrow(_assign(index, ratio, 0), schema))
    blocks = (stored.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / _VECTORS).cast("int").alias("v_blocks"))
              .join(asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / _QUERIES).cast("int").alias("q_blocks")), "list"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    blocks = F.broadcast(blocks)  # a row for each list
    left = asked.join(blocks, "list").withColumn("q", own("q_blocks")).withColumn("v", every("v_blocks")).select("list", "q", "v", "vec_id", "vector")
    right = stored.join(blocks, "list").withColumn("v", own("v_blocks")).withColumn("q", every("q_blocks")).select("list", "q", "v", "vec_id", "vector")
    near = left.groupBy("list", "q", "v").cogroup(right.groupBy("list", "q", "v")).applyInArrow(_compare(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best).cast("int"))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
