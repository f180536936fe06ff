"""The toxicity and quality models compared with plain versions, and odd rows."""

from __future__ import annotations

from itertools import combinations
from math import log, sqrt

import numpy as np
import pytest

from tessera.llm import quality, toxicity

# Sentences made up for the test, a mild insult among them.
CLEAN = [f"the {a} {b} stood near the old {c}" for a in ("green", "quiet", "small") for b in ("garden", "station", "river") for c in ("bridge", "market", "tower")]
RUDE = [text.replace("stood", "blockhead stood") for text in CLEAN]
ODD = [(1, None), (2, ""), (3, "1234 !?"), (4, "a"), (4, "a"), (None, "no id"), (5, "word " * 60_000), (6, "é😀\0 x")]


def _kernel(one: bytes, other: bytes) -> float:
    """Shared letter sequences of length four, a longer reach counting less."""
    def parts(word):
        word = b"\0" + word + b"\0"
        found = [(bytes(word[k] for k in at), 0.7 ** (at[3] - at[0] + 1)) for at in combinations(range(len(word)), 4) if at[3] - at[0] <= 5]
        return found, sqrt(sum(value**2 for _, value in found))
    (a, norm_a), (b, norm_b) = parts(one), parts(other)
    return sum(v * w for s, v in a for t, w in b if s == t) / norm_a / norm_b


def test_compiled_string_kernel_equals_the_plain_one():
    words = [toxicity.letters(np.frombuffer(w, np.uint8)).tobytes().strip(b"\0") for w in (b"blockhead", b"blo-ckhxead", b"garden", b"gardener", b"banana")]
    space = toxicity._Landmarks(words)
    found = space.features(words)
    assert found @ found.T == pytest.approx(np.array([[_kernel(a, b) for b in words] for a in words]), abs=1e-4)
    weights = np.random.default_rng(1).normal(size=found.shape[1])
    compiled = toxicity.word_decisions(toxicity._codes_of(words), space.compile(weights), 0.5)
    assert compiled == pytest.approx(found @ weights + 0.5, abs=1e-4)


@pytest.fixture(scope="module")
def labelled(spark, docs_of):
    texts = [*CLEAN, *RUDE]
    labels = spark.createDataFrame([(k, int(k >= len(CLEAN))) for k in range(len(texts))], "doc_id long, marked int")
    return texts, docs_of(list(enumerate(texts))), labels


def test_indicators_are_scaled_by_class_ratios(labelled):
    texts, docs, labels = labelled
    model = quality.train_quality(docs, labels, "marked")
    n = len(CLEAN)
    for letter in "abgkqz":
        has = [letter in text for text in texts]
        ratio = log((sum(has[n:]) + 1) / (n + 2)) - log((sum(has[:n]) + 1) / (n + 2))
        assert model.scale[ord(letter)] == pytest.approx(ratio**2)


@pytest.mark.parametrize("train,score", [(toxicity.train_toxicity, toxicity.score_toxicity), (quality.train_quality, quality.score_quality)])
def test_scores_tell_classes_apart_and_odd_rows_have_one(spark, docs_of, labelled, train, score):
    _, docs, labels = labelled
    model = train(docs, labels, "marked")
    new = {r.doc_id: r.score for r in score(docs_of([(1, "a blockhead near the station"), (2, "a garden near the station")]), model).collect()}
    assert new[1] > new[2]
    rows = score(docs_of(ODD), model).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(i) for i, _ in ODD)
    assert all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.doc_id in (1, 2)}) == 1 and len({r.score for r in rows if r.doc_id == 4}) == 1
    assert score(docs.limit(0), model).count() == 0
    without = train(docs, labels.where("marked = 0"), "marked")
    assert len({r.score for r in score(docs, without).collect()}) == 1
