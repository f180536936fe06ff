"""Rearranged texts compared with a plain version, and restored."""

import re
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.infilling import RankIndex, fill_in_middle, restored


def _plain(doc_id, text, rate=90, suffix_first=20):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    a, b, chance, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or chance % 100 >= rate:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if order % 100 < suffix_first:
        return doc_id, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_equals_a_plain_version_and_restores(spark, docs_of, odd_docs):
    texts = [None, "", "a", "é", "\n\n", "It's 3 o'clock, Zoë!", "漢字 and 😀", "marks <P> in it", "near < P> <S <<M", "word " * 30_000, "same", "same"]
    rows = [(k * 100 + i, text) for k in range(12) for i, text in enumerate(texts)] + [(None, "no id"), (5, "twice"), (5, "twice")]
    for docs in (docs_of(rows), docs_of([]), odd_docs):
        found = fill_in_middle(docs).withColumn("text", restored(F.col("output"), F.col("form"))).collect()
        plain = {(r.doc_id, r.text or ""): _plain(r.doc_id, r.text) for r in docs.collect()}
        assert len(found) == docs.count()
        for r in found:
            assert tuple(r)[:-1] == plain[r.doc_id, r.text]


def test_rank_index_is_exact_with_few_segments():
    random = np.random.default_rng(4)
    for steps in (np.ones(5000, int), random.integers(1, 12, 200_000), random.choice([1, 5, 9000], 3000, p=[0.5, 0.49, 0.01]), np.array([3]), np.array([], int)):
        values = np.cumsum(steps)
        index = RankIndex(values)
        assert len(index) == len(values)
        assert not len(values) or (index[np.arange(len(values))] == values).all()
    assert len(RankIndex(np.arange(100_000) * 7).starts) == 1
