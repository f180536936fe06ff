"""Finds benchmark passages inside documents by a prefix-filtered join.

A benchmark window is a run of consecutive item words; it occurs in a
document when all its words stand there in order. Such full containment needs
only one join token per window: its rarest word, by occurrence over the whole
corpus. Each place of that word in a document gives one candidate start; the
window must fit between the document's ends, and its words are then compared
one by one. Frequent words are therefore never joined unless a window has
nothing rarer.

The benchmark is taken in blocks of bounded size, each sent to the tasks that
read the documents, so its total size has no limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import ALPHANUMERIC, byte_views, map_texts, settled, word_hashes

#: Benchmark bytes held by a task at a time, about.
BLOCK_BYTES = 8_000_000
#: Candidates checked at a time.
_PAIRS = 1 << 20


class WindowIndex:
    """The windows of a block of items, by their rarest word."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], width: int, counts: dict[int, int]):
        starts, lengths, owner, begin = [], [], [], 0
        for k, (_, words) in enumerate(items):
            size = min(width, len(words))
            if size:
                n = len(words) - size + 1
                starts.append(begin + np.arange(n))
                lengths.append(np.full(n, size))
                owner.append(np.full(n, k))
            begin += len(words)
        self.names = [name for name, _ in items]
        self.words = np.concatenate([words for _, words in items] or [np.empty(0, np.uint64)])
        join = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
        starts, lengths, owner = join(starts), join(lengths), join(owner)
        often = np.array([counts.get(w, 0) for w in self.words.tolist()] + [0], np.int64)
        offset, least = np.zeros(len(starts), np.int64), np.full(len(starts), np.iinfo(np.int64).max)
        for k in range(width):
            here = np.where(k < lengths, often[np.minimum(starts + k, len(self.words))], least)
            offset[here < least] = k
            least = np.minimum(here, least)
        key = self.words[starts + offset] if len(starts) else np.empty(0, np.uint64)
        order = np.argsort(key, kind="stable")
        self.start, self.length, self.owner, self.offset = starts[order], lengths[order], owner[order], offset[order]
        self.keys, self.first = np.unique(key[order], return_index=True)
        self.first = np.append(self.first, len(key))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """Marks the document words that lie in a window; and whose windows."""
        hit, owners = np.zeros(len(words), bool), set()
        if not len(self.keys) or not len(words):
            return hit, owners
        key = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        place = np.flatnonzero(self.keys[key] == words)
        key = key[place]
        many = self.first[key + 1] - self.first[key]
        ends = np.cumsum(many)
        for low in range(0, int(ends[-1]) if len(ends) else 0, _PAIRS):
            pair = np.arange(low, min(low + _PAIRS, int(ends[-1])))
            at = np.searchsorted(ends, pair, side="right")
            window = self.first[key[at]] + pair - (ends[at] - many[at])
            start = place[at] - self.offset[window]
            fits = (start >= 0) & (start + self.length[window] <= len(words))
            start, window = start[fits], window[fits]
            for k in range(int(self.length.max())):
                inside = k < self.length[window]
                same = ~inside
                same[inside] = words[start[inside] + k] == self.words[self.start[window[inside]] + k]
                start, window = start[same], window[same]
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + self.length[window], -1)
            hit |= np.cumsum(change[:-1]) > 0
            owners.update(np.unique(self.owner[window]).tolist())
        return hit, owners


def _counter(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for text in byte_views(batch.column(0)):
                words = word_hashes(text, ALPHANUMERIC)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                total += np.bincount(at[vocabulary[at] == words], minlength=len(vocabulary))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary[seen].view(np.int64)), pa.array(total[seen])], ["word", "n"])

    return count


def _marker(index: WindowIndex, whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, places, names = [], [], [], []
            for row, text in enumerate(byte_views(batch.column(2))):
                words = word_hashes(text, ALPHANUMERIC)
                hit, owners = index.find(words)
                if whole or owners:
                    kept.append(row)
                    n_words.append(len(words))
                    places.append(np.flatnonzero(hit).astype(np.int32))
                    names.append(sorted({index.names[k] for k in owners} - {None}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept, pa.int64())), batch.column(1).take(pa.array(kept, pa.int64())),
                 pa.array(n_words, pa.int64()), pa.array(places, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.string())),
                 pa.array([int(whole)] * len(kept), pa.int32())],
                ["doc_id", "text_hash", "n_words", "hit_words", "items", "copies"])

    return mark


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, ``n_words``,
    ``hit_words`` (positions of words inside an occurrence of any window of
    ``width`` consecutive words of a ``benchmark`` item, ascending) and
    ``items`` (the item_id values, as strings, of items with such a window).

    An item with fewer words is one window; without words or text it has
    none. A document without text has no words. Windows of items without an
    id count as hits but are not listed. Repeated document rows stay; other
    columns of either table are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + int(size) // BLOCK_BYTES
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        words = [(r.item_id, word_hashes(np.frombuffer(r.text.encode(), np.uint8), ALPHANUMERIC)) for r in rows]
        vocabulary = np.unique(np.concatenate([w for _, w in words] or [np.empty(0, np.uint64)]))
        counts = {}
        if len(vocabulary):
            counted = map_texts(docs.select("text"), _counter(vocabulary), "word long, n long")
            counts = {r.word % 2**64: r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
        marked = map_texts(
            texts, _marker(WindowIndex(words, width, counts), block == 0),
            f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_hash long, n_words long, hit_words array<int>, items array<string>, copies int")
        found = marked if found is None else found.unionAll(marked)
    one = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.sort_array(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.sum("copies").cast("int").alias("copies"))
    return one.select("doc_id", "n_words", "hit_words", "items", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def contaminated(n_hit: Column, n_words: Column, one_in: int = 20) -> Column:
    """Whether benchmark passages hold at least one in ``one_in`` words."""
    return (n_hit > 0) & (n_hit * one_in >= n_words)
