"""What the trained classifiers share: a bounded labelled sample, linear
support vectors and calibrated scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold of a document: CRC-32 of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, longest: int = 20_000) -> list[tuple[str, int]]:
    """Up to ``per_class`` texts of each class (0 and 1) of ``labels`` (doc_id
    and ``label``), picked by a hash of the id; those over ``longest``
    characters are left out, so that the sample fits on the driver."""
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null")
    picked = [rows.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    texts = docs.select("doc_id", "text").where(F.length("text") <= longest)
    found = texts.join(F.broadcast(picked[0].unionAll(picked[1]).distinct()), "doc_id").select("doc_id", "text", "label").collect()
    return [(r.text, r.label) for r in sorted(found, key=lambda r: (r.doc_id, r.label, r.text))]


def support_vectors(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, size: int, cost: float, passes: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of a linear classifier with hinge loss, by dual coordinate
    descent. A row is (feature numbers, values); ``y`` is +1 or -1; ``cost``
    bounds each row's dual variable and is shared out so that both classes
    count alike."""
    share = {s: len(y) / (2 * max(1, int((y == s).sum()))) for s in (1, -1)}
    bound = np.array([cost * share[int(s)] for s in y])
    square = np.array([float(v @ v) for _, v in rows])
    dual, weights = np.zeros(len(rows)), np.zeros(size)
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            if square[k] <= 0:
                continue
            at, value = rows[k]
            slope = y[k] * float(weights[at] @ value) - 1
            new = min(max(dual[k] - slope / square[k], 0.0), bound[k])
            if new != dual[k]:
                weights[at] += (new - dual[k]) * y[k] * value
                dual[k] = new
    return weights


def calibrate(decisions: np.ndarray, y: np.ndarray, steps: int = 60) -> tuple[float, float]:
    """Slope and intercept of a logistic curve from decisions to the chance of
    class +1, with targets drawn in a little so that it stays finite."""
    n1, n0 = int((y > 0).sum()), int((y <= 0).sum())
    target = np.where(y > 0, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([decisions, np.ones(len(decisions))], axis=1)
    theta = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * theta), -2, 2)
    return max(float(theta[0]), 1e-3), float(theta[1])


def chance(decisions: np.ndarray, curve: tuple[float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(curve[0] * decisions + curve[1], -30, 30)))
