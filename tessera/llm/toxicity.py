"""Finds toxic documents with a string-kernel support vector machine.

The kernel compares words by the letter sequences of length four they share,
gaps allowed and paid for, so a spelling with inserted or missing letters
stays close to the word it hides. Signs within a word are skipped and letters
set apart by spaces are joined before. A Nystrom map over landmark words
turns the kernel into few features, on which a linear machine is fitted; a
document is as toxic as its most toxic word, and which word that is in a
labelled text is learned along with the machine.

The fitted machine is linear in the shared sequences, so it is compiled into
one weight for each possible sequence, and scoring is a few table look-ups a
letter, whatever the number of landmarks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.learning import calibrate, chance, labelled_sample, support_vectors
from tessera.llm.text import BLOCK, byte_views

#: Steps to the second, third and fourth letter, and what a gap costs.
_STEPS = [(a, b, d) for d in (3, 4, 5) for a, b in combinations(range(1, d), 2)]
_DECAY = 0.7
_CODES = 32  # word edge, 26 letters, others by hash
_SKIP = 255

_CLASS = np.full(256, _SKIP, np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = 0
for _k in range(26):
    _CLASS[[65 + _k, 97 + _k]] = 1 + _k
_CLASS[0x80:0xC0] = 27 + np.arange(64) % 5  # the last bytes of a character; first ones are skipped

def letters(text: np.ndarray) -> np.ndarray:
    """Codes of a text's letters, with a 0 before, between and after words."""
    codes = _CLASS[text]
    codes = codes[codes != _SKIP]
    codes = np.concatenate([np.zeros(1, np.uint8), codes, np.zeros(1, np.uint8)])
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    edge = np.flatnonzero(codes == 0)
    single = np.diff(edge) == 2
    codes[edge[1:-1][single[:-1] & single[1:]]] = _SKIP
    return codes[codes != _SKIP]


def _sequences(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Gap steps, and at each start the number of a sequence and whether it
    stays within a word."""
    edge = np.flatnonzero(codes == 0)
    place = np.arange(len(codes))
    reach = edge[np.minimum(np.searchsorted(edge, place, side="right"), len(edge) - 1)] - place
    c = codes.astype(np.uint32)
    c5, c10, c15 = c << np.uint32(5), c << np.uint32(10), c << np.uint32(15)
    for a, b, d in _STEPS:
        n = len(c) - d
        if n > 0:
            yield d, c15[:n] | c10[a : a + n] | c5[b : b + n] | c[d:], reach[:n] >= d


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Norm of a word by its number of codes, both edges included."""
    total = np.zeros(len(lengths))
    for _, _, d in _STEPS:
        total += np.maximum(lengths - d, 0) * _DECAY ** (2 * (d + 1))
    return np.sqrt(np.maximum(total, _DECAY**8))


def word_decisions(codes: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    """The machine's decision for each word of a coded text."""
    edge = np.flatnonzero(codes == 0)
    if len(edge) < 2:
        return np.empty(0)
    total = np.zeros(len(codes), np.float32)
    for d, sequence, inside in _sequences(codes):
        total[: len(sequence)] += np.float32(_DECAY ** (d + 1)) * weights[sequence] * inside
    return np.add.reduceat(total, edge[:-1]) / _norms(np.diff(edge) + 1) + bias


def _codes_of(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)


class _Landmarks:
    """The Nystrom map of a set of landmark words."""

    def __init__(self, words: list[bytes]):
        row, sequence, value = self._vectors(words)
        self.sequences, column = np.unique(sequence, return_inverse=True)
        self.vectors = np.zeros((len(self.sequences), len(words)))
        np.add.at(self.vectors, (column, row), value)
        size, axes = np.linalg.eigh(self.vectors.T @ self.vectors)
        keep = size > 1e-6
        self.map = axes[:, keep] / np.sqrt(size[keep])

    @staticmethod
    def _vectors(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = _codes_of(words)
        edge = np.flatnonzero(codes == 0)
        word = np.searchsorted(edge, np.arange(len(codes)), side="right") - 1
        norm = _norms(np.diff(edge) + 1)
        parts = [(word[: len(s)][inside], s[inside], np.full(int(inside.sum()), _DECAY ** (d + 1))) for d, s, inside in _sequences(codes)]
        row, sequence, value = (np.concatenate(p) for p in zip(*parts))
        return row, sequence, value / norm[row]

    def features(self, words: list[bytes]) -> np.ndarray:
        row, sequence, value = self._vectors(words)
        at = np.minimum(np.searchsorted(self.sequences, sequence), len(self.sequences) - 1)
        keep = np.flatnonzero(self.sequences[at] == sequence)
        keep = keep[np.argsort(row[keep], kind="stable")]
        kernel = np.zeros((len(words), self.vectors.shape[1]))
        for low in range(0, len(keep), 8_000):
            k = keep[low : low + 8_000]
            first = np.flatnonzero(np.append(True, row[k][1:] != row[k][:-1]))
            kernel[row[k][first]] += np.add.reduceat(value[k, None] * self.vectors[at[k]], first)
        return kernel @ self.map

    def compile(self, weights: np.ndarray) -> np.ndarray:
        table = np.zeros(_CODES**4, np.float32)
        table[self.sequences] = self.vectors @ (self.map @ weights)
        return table


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    curve: tuple[float, float]

    def decide(self, text: np.ndarray) -> float:
        """Of the most toxic word; texts are read in blocks that overlap."""
        most = -2.0
        for start in range(0, max(len(text), 1), BLOCK):
            found = word_decisions(letters(text[start : start + BLOCK + 200]), self.weights, self.bias)
            most = max(most, float(found.max(initial=-2.0)))
        return most


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 2000,
                   landmarks: int = 400, cost: float = 2.0, rounds: int = 4) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled texts of each class. Without both
    classes every text scores near nought."""
    sample = labelled_sample(docs, labels, label, per_class, longest=8000)
    bags = [sorted({w for w in letters(np.frombuffer(t.encode(), np.uint8)).tobytes().split(b"\0") if 1 < len(w) <= 40}) for t, _ in sample]
    y = np.array([k for _, k in sample], int)
    if not len(y) or y.min() == y.max():
        return ToxicityModel(np.zeros(_CODES**4, np.float32), -2.0, (1.0, -2.0))
    # Copies of a text would make all its words look alike; they mostly share
    # their longest word.
    longest = [max(b, key=lambda w: (len(w), w), default=b"") for b in bags]
    new = np.array([longest.index(w) == k or not w for k, w in enumerate(longest)])
    late = np.arange(len(y)) % 5 == 4  # kept for the calibration
    of = {k: Counter(w for b, c, u in zip(bags, y, new & ~late) if u and c == k for w in b) for k in (0, 1)}
    n = {k: max(1, int(((y == k) & new & ~late).sum())) for k in (0, 1)}
    # How much a word speaks for the toxic class. The clear ones are examples
    # from the start; a toxic text without any is asked for its worst word
    # once there is a machine.
    often = {w: (c / n[1]) / ((of[0][w] + 0.5) / n[0]) for w, c in of[1].items()}
    speaks = {w: of[1][w] * np.log(ratio) for w, ratio in often.items() if ratio > 4} or dict.fromkeys(of[1], 0.0)
    clear = {w for w, s in speaks.items() if s > 12} or {max(speaks, key=lambda w: (speaks[w], w))}
    unsure = [[w for w in b if not of[0][w] and w in speaks] for b, c, u in zip(bags, y, new & ~late) if u and c and not clear & set(b)]
    random = np.random.default_rng(11)
    clean = sorted(set(of[0]) - clear)
    clean_codes = _codes_of(clean)
    against = [clean[k] for k in random.permutation(len(clean))[:4000]]
    toxic = sorted(clear)
    for turn in range(rounds):
        marks = sorted(toxic, key=lambda w: (-speaks[w], w))[: landmarks // 2]
        space = _Landmarks(sorted({*marks, *against[: landmarks // 2]}))
        words = [*toxic, *against]
        x = space.features(words)
        x = np.hstack([x, np.ones((len(x), 1))])
        side = np.array([1] * len(toxic) + [-1] * len(against))
        every = np.arange(x.shape[1])
        w = support_vectors([(every, v) for v in x], side, x.shape[1], cost, passes=8)
        table, bias = space.compile(w[:-1]), float(w[-1])
        if turn < rounds - 1:
            hardest = [clean[k] for k in np.argsort(-word_decisions(clean_codes, table, bias))[:1500]]
            against = list(dict.fromkeys([*hardest, *against]))
            worst = [(float(d.max()), b[int(d.argmax())]) for b in unsure if b for d in [word_decisions(_codes_of(b), table, bias)]]
            toxic = sorted(clear | {w for d, w in worst if d > -0.2})
    model = ToxicityModel(table, bias, (3.0, 0.0))
    if 0 < y[late].sum() < late.sum():
        decided = np.array([model.decide(np.frombuffer(t.encode(), np.uint8)) for (t, _), l in zip(sample, late) if l])
        model.curve = calibrate(decided, np.where(y[late] > 0, 1, -1))
    return model


def _score(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decided = np.array([model.decide(t) for t in byte_views(batch.column(1))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance(decided, model.curve))], ["doc_id", "score"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every row of
    ``docs`` (doc_id, text). A null text is empty, and a text without letters
    scores as low as any. Other columns are ignored."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_score(model), f"doc_id {kind}, score double")
