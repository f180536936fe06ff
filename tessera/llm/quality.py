"""Scores document quality with naive Bayes support vectors.

A document is the set of its character n-grams and of marks for a word said
twice in a row. Each indicator is scaled by the log of how much more often
the good than the bad class has it, and a linear hinge-loss model is fitted
on the scaled indicators. Scoring reads each text once, in Arrow tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.learning import calibrate, chance, labelled_sample, support_vectors
from tessera.llm.text import BLOCK, SPACED, byte_views, word_hashes

#: Indicators; the last few are for repeated words.
SIZE = 1 << 16
_REPEATS = 4


def indicators(text: np.ndarray) -> np.ndarray:
    """Numbers of the n-grams (of one to three bytes) that a text has."""
    seen = np.zeros(SIZE + _REPEATS, bool)
    for start in range(0, len(text), BLOCK):
        b = text[start : start + BLOCK + 2].astype(np.uint32)
        seen[b] = True
        pair = b[:-1] * np.uint32(2654435761) + b[1:] * np.uint32(40503)
        seen[256 + (pair >> np.uint32(16)) % np.uint32(SIZE - 256)] = True
        triple = (pair[:-1] ^ (pair[:-1] >> np.uint32(15))) * np.uint32(2246822519) + b[2:] * np.uint32(3266489917)
        seen[256 + (triple >> np.uint32(16)) % np.uint32(SIZE - 256)] = True
    words = word_hashes(text, SPACED)
    again = np.count_nonzero(words[1:] == words[:-1]) / max(1, len(words))
    seen[SIZE : SIZE + int(np.searchsorted([0.02, 0.1, 0.3, 0.6], again))] = True
    return np.flatnonzero(seen)


@dataclass
class QualityModel:
    weights: np.ndarray  # of indicators, class ratio included
    scale: np.ndarray  # squared class ratio, for a document's length
    bias: float
    curve: tuple[float, float]

    def decide(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(self.scale[found].sum() + 1e-9)) + self.bias if len(found) else self.bias


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 4000, cost: float = 1.0) -> QualityModel:
    """Fit on at most ``per_class`` labelled texts of each class. Without both
    classes every text scores one half."""
    sample = labelled_sample(docs, labels, label, per_class)
    found = [indicators(np.frombuffer(text.encode(), np.uint8)) for text, _ in sample]
    y = np.array([1 if k else -1 for _, k in sample])
    size = SIZE + _REPEATS
    if not len(y) or abs(y.sum()) == len(y):
        return QualityModel(np.zeros(size), np.ones(size), 0.0, (1.0, 0.0))
    late = np.arange(len(y)) % 4 == 3  # kept for the calibration
    counts = {s: np.ones(size) for s in (1, -1)}
    for f, s in zip(found, y):
        counts[int(s)][f] += 1
    totals = {s: int((y == s).sum()) + 2 for s in (1, -1)}
    ratio = np.log(counts[1] / totals[1]) - np.log(counts[-1] / totals[-1])
    one = np.array([1.0])

    def fit(keep: np.ndarray) -> QualityModel:
        rows = []
        for k in np.flatnonzero(keep):
            value = ratio[found[k]]
            value = value / np.sqrt(value @ value + 1e-9)
            rows.append((np.append(found[k], size), np.append(value, one)))
        w = support_vectors(rows, y[keep], size + 1, cost)
        return QualityModel(w[:-1] * ratio, ratio**2, float(w[-1]), (1.0, 0.0))

    if 0 < (y[late] > 0).sum() < late.sum():
        part = fit(~late)
        curve = calibrate(np.array([part.decide(found[k]) for k in np.flatnonzero(late)]), y[late])
    else:
        curve = (1.0, 0.0)
    model = fit(np.ones(len(y), bool))
    model.curve = curve
    return model


def _score(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decided = np.array([model.decide(indicators(t)) for t in byte_views(batch.column(1))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance(decided, model.curve))], ["doc_id", "score"])

    return score


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of
    ``docs`` (doc_id, text). A null text is empty; an empty text has no
    indicators and gets the model's bias. Other columns are ignored."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_score(model), f"doc_id {kind}, score double")
