"""Labels the words of code-switched text with a linear-chain conditional
random field, and documents with the language that most of it is in.

A word's features are its first and last letters, its inner letter n-grams
and the word itself; learned transitions say how seldom neighbours differ in
language. Training sequences are runs of labelled texts in several languages
put one after another, so switches occur in them. Forward-backward gives each
word's chances. It is computed for a whole batch of texts as one chain cut
into blocks that run side by side: first each block's product, then the
vectors that enter and leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from tessera.llm.text import LOWER, byte_views, map_texts, word_bounds

#: Feature weights for each language.
SIZE = 1 << 17
#: ``[a-z]`` and every non-ASCII character, on lower-cased text.
_LETTERS = np.zeros(256, bool)
_LETTERS[97:123] = _LETTERS[128:] = True
#: Bytes of text taken together, about.
_BATCH = 500_000
_RUNS = ArrayType(StructType().add("first", IntegerType()).add("last", IntegerType()).add("lang", StringType()))


def _hash(a: np.ndarray, salt: int) -> np.ndarray:
    a = (a ^ np.uint32(salt * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
    return ((a ^ (a >> np.uint32(13))) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - 17)


def word_features(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(n-gram features of all words in order, where each word's begin, three
    more features a word) of a lower-cased text. An n-gram is three bytes
    that end within the word, so the first ones see what stands before it."""
    starts, ends = word_bounds(text, _LETTERS)
    if not len(starts):
        return np.empty(0, np.uint32), starts, np.empty((0, 3), np.uint32)
    inside = _LETTERS[text]
    b = np.where(inside, text, np.uint8(0)).astype(np.uint32)
    b = np.concatenate([np.zeros(2, np.uint32), b, np.zeros(3, np.uint32)])
    triple = b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]
    grams = _hash(triple, 1)[:-3][inside]
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    total = np.add.reduceat(_hash(triple, 5)[:-3][inside] * (np.arange(len(grams), dtype=np.uint32) - np.repeat(first, lengths).astype(np.uint32) + np.uint32(1)), first)
    prefix = np.where(lengths > 2, triple[starts + 2], triple[ends - 1])
    return grams, first, np.stack([_hash(prefix, 2), _hash(triple[ends - 1], 3), _hash(total.astype(np.uint32), 4)], axis=1)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # SIZE x languages
    switch: np.ndarray  # log weight of each transition
    start: np.ndarray

    def emissions(self, grams: np.ndarray, first: np.ndarray, more: np.ndarray) -> np.ndarray:
        lengths = np.diff(np.append(first, len(grams)))
        score = np.add.reduceat(self.weights[grams], first, axis=0) / np.sqrt(lengths)[:, None]
        return score + self.weights[more[:, 0]] + self.weights[more[:, 1]] + self.weights[more[:, 2]]


def forward_backward(emissions: np.ndarray, begins: np.ndarray, switch: np.ndarray, start: np.ndarray, block: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Each word's chances of each language, and the expected transitions,
    for texts laid end to end; ``begins`` marks their first words."""
    n, k = emissions.shape
    rows = -(-n // block)
    e = np.ones((rows * block, k))
    e[:n] = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    new = np.zeros(rows * block, bool)
    new[:n] = begins
    e, new = e.reshape(rows, block, k), new.reshape(rows, block)
    a, s = np.exp(switch), np.exp(start) / np.exp(start).sum()
    # One step for all blocks: from a row vector before a word to one after it.
    # A first word forgets what was before.
    step = lambda v, t: np.where(new[:, t, None, None], v.sum(axis=2, keepdims=True) * s, v @ a) * e[:, t, None, :]
    scaled = lambda v, axes: v / np.maximum(v.sum(axis=axes, keepdims=True), 1e-300)
    product = np.broadcast_to(np.eye(k), (rows, k, k))
    for t in range(block):
        product = scaled(step(product, t), (1, 2))
    enter, leave = np.zeros((rows, 1, k)), np.zeros((rows, k, 1))
    v, w = np.full((1, k), 1 / k), np.full((k, 1), 1 / k)
    for r in range(rows):
        enter[r] = v
        v = scaled(v @ product[r], None)
    for r in reversed(range(rows)):
        leave[r] = w
        w = scaled(product[r] @ w, None)
    ahead, behind = np.empty((rows, block, k)), np.empty((rows, block, k))
    for t in range(block):
        enter = scaled(step(enter, t), 2)
        ahead[:, t] = enter[:, 0]
    for t in reversed(range(block)):
        behind[:, t] = leave[:, :, 0]
        after = e[:, t, :, None] * leave
        leave = scaled(np.where(new[:, t, None, None], (s[:, None] * after).sum(axis=1, keepdims=True), a @ after), 1)
    ahead, behind = ahead.reshape(-1, k)[:n], behind.reshape(-1, k)[:n]
    chances = ahead * behind
    chances /= chances.sum(axis=1, keepdims=True)
    inner = np.flatnonzero(~begins[1:])
    after = e.reshape(-1, k)[1:n][inner] * behind[1:][inner]
    total = np.einsum("ni,ij,nj->n", ahead[:-1][inner], a, after)
    return chances, a * np.einsum("ni,nj->ij", ahead[:-1][inner] / total[:, None], after)


def _sample(docs: DataFrame, per_language: int, longest: int) -> list:
    """(``lang``, ``text``) of up to ``per_language`` documents of each language.

    The ids of a language fall into so many buckets by their hash, of which the
    smallest hash is taken. Only hashes meet in a task, however many documents
    a language has."""
    rows = docs.where("lang is not null and text is not null").select("lang", F.xxhash64("doc_id").alias("hash"), "text")
    chosen = rows.groupBy("lang", F.pmod("hash", F.lit(per_language))).agg(F.min("hash").alias("hash")).select("lang", "hash")
    begin = F.pmod(F.shiftright("hash", 20), F.greatest(F.lit(1), F.length("text") - longest)).cast("int")
    run = F.substr("text", begin + 1, F.lit(longest))
    # Of a long text a run of whole words; there is a chosen row for each bucket.
    whole = F.when(begin > 0, F.regexp_replace(run, r"^\S+\s+", "")).otherwise(run)
    return rows.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "hash", whole.alias("text")).dropDuplicates(["lang", "hash"]).collect()


def train_languages(docs: DataFrame, per_language: int = 400, longest: int = 6000, passes: int = 5) -> LanguageModel:
    """Fit on every value of ``lang``: on at most ``per_language`` documents of
    each, and on a run of ``longest`` characters of longer texts. ``docs`` has
    doc_id, text and lang; rows without text or lang are left out. With fewer
    than two languages all text is in the one there is."""
    sample = _sample(docs, per_language, longest)
    languages = sorted({r.lang for r in sample})
    k = max(1, len(languages))
    model = LanguageModel(languages or ["und"], np.zeros((SIZE, k)), np.zeros((k, k)), np.zeros(k))
    if k < 2:
        return model
    random = np.random.default_rng(5)
    runs = []
    for r in sorted(sample, key=lambda r: (r.lang, r.text)):
        grams, first, more = word_features(LOWER[np.frombuffer(r.text.encode(), np.uint8)])
        cut = 0
        while cut < len(first):
            end = min(cut + int(random.integers(4, 60)), len(first))
            stop = first[end] if end < len(first) else len(grams)
            runs.append((grams[first[cut] : stop], first[cut:end] - first[cut], more[cut:end], languages.index(r.lang)))
            cut = end
    squares = [np.full((SIZE, k), 1e-2), np.full((k, k), 1e-2), np.full(k, 1e-2)]
    for turn in range(passes):
        order = random.permutation(len(runs))
        for part in np.array_split(order, max(1, len(order) // 1500)):
            grams = np.concatenate([runs[i][0] for i in part])
            offsets = np.cumsum([0, *[len(runs[i][0]) for i in part]])
            first = np.concatenate([runs[i][1] + o for i, o in zip(part, offsets)])
            more = np.concatenate([runs[i][2] for i in part])
            truth = np.repeat([runs[i][3] for i in part], [len(runs[i][1]) for i in part])
            begins = np.zeros(len(truth), bool)
            begins[np.cumsum([0, *[len(runs[i][1]) for i in part]])[:-1:4]] = True
            emissions = model.emissions(grams, first, more)
            chances, moves = forward_backward(emissions, begins, model.switch, model.start, block=64)
            error = -chances
            error[np.arange(len(truth)), truth] += 1
            lengths = np.diff(np.append(first, len(grams)))
            slopes = [np.empty((SIZE, k)), -moves, error[begins].sum(axis=0)]
            np.add.at(slopes[1], (truth[:-1][~begins[1:]], truth[1:][~begins[1:]]), 1)
            spread = np.repeat(error / np.sqrt(lengths)[:, None], lengths, axis=0)
            for j in range(k):
                slopes[0][:, j] = np.bincount(grams, spread[:, j], SIZE) + sum(np.bincount(more[:, m], error[:, j], SIZE) for m in range(3))
            for value, slope, square in zip((model.weights, model.switch, model.start), slopes, squares):
                slope -= 1e-3 * value
                square += slope**2
                value += 0.3 * slope / np.sqrt(square)
    model.weights = model.weights.astype(np.float32)
    return model


def _label(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array(model.languages, object)

    def group(texts: list[np.ndarray]) -> tuple[list, list, list]:
        found = [word_features(LOWER[t]) for t in texts]
        counts = np.array([len(f[1]) for f in found])
        langs, scores, runs = [None] * len(texts), [0.0] * len(texts), [[] for _ in texts]
        if not counts.sum():
            return langs, scores, runs
        offsets = np.cumsum([0, *[len(f[0]) for f in found]])
        emissions = model.emissions(
            np.concatenate([f[0] for f in found]), np.concatenate([f[1] + o for f, o in zip(found, offsets)]), np.concatenate([f[2] for f in found]))
        full = np.flatnonzero(counts)
        at = (np.cumsum(counts) - counts)[full]
        begins = np.zeros(len(emissions), bool)
        begins[at] = True
        chances, _ = forward_backward(emissions, begins, model.switch, model.start)
        share = np.add.reduceat(chances, at, axis=0) / counts[full][:, None]
        word = chances.argmax(axis=1)
        change = np.flatnonzero(begins | np.append(True, word[1:] != word[:-1]))
        ends = np.append(change[1:], len(word))
        of = np.searchsorted(at, change, side="right") - 1
        for row, best, score in zip(full.tolist(), share.argmax(axis=1).tolist(), share.max(axis=1).tolist()):
            langs[row], scores[row] = names[best], min(1.0, score)
        for d, a, b, w in zip(of.tolist(), change.tolist(), ends.tolist(), word[change].tolist()):
            runs[full[d]].append({"first": a - int(at[d]), "last": b - 1 - int(at[d]), "lang": names[w]})
        return langs, scores, runs

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("lang", pa.string())]))
        for batch in batches:
            texts, held, row = [], 0, 0
            whole = batch.column(2).field(batch.schema.field(2).type.get_field_index("text")) if batch.num_columns > 2 else batch.column(1)
            lettered = batch.column(1).is_valid().to_pylist()
            for text, there in zip(byte_views(whole), lettered):
                texts.append(text if there else text[:0])
                held += len(text)
                if held > _BATCH or row + len(texts) == batch.num_rows:
                    langs, scores, runs = group(texts)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(row, len(texts)), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(runs, kind),
                         *[c.slice(row, len(texts)) for c in batch.columns[2:]]],
                        ["doc_id", "lang_pred", "score", "runs", *batch.schema.names[2:]])
                    row, texts, held = row + len(texts), [], 0

    return label


def identify_languages(docs: DataFrame, model: LanguageModel, with_rows: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, ``lang_pred``
    (the language of most of the text, ``und`` if the text is null or has no
    letter), ``score`` (that language's share of the words, by their chances;
    0 for ``und``) and ``runs`` of words in one language: ``first`` and
    ``last`` word from 0, and ``lang``. Other columns are ignored;
    ``with_rows`` adds the whole document as the struct ``row``, so that the
    result need not be joined to the texts again."""
    schema = StructType([docs.schema["doc_id"]]).add("lang_pred", StringType()).add("score", DoubleType()).add("runs", _RUNS)
    whole = []
    if with_rows:
        schema = schema.add("row", docs.schema)
        whole = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")]
    # The text itself is sent once.
    text = F.when(F.col("text").rlike(r"\p{L}"), F.lit(True) if with_rows else F.col("text")).alias("text")
    found = map_texts(docs.select("doc_id", text, *whole), _label(model), schema)
    return found.withColumn("lang_pred", F.coalesce("lang_pred", F.lit("und")))
