"""Encodes texts with a SentencePiece vocabulary of the merge type, and decodes
them.

A word starts as single characters. An agenda holds its adjacent pairs that
together are a piece of the vocabulary, in the order of their scores; the best
pair becomes one symbol, which makes new pairs with its neighbours, until none
is left.

No piece reaches from letters into other signs or past a space mark, so a text
is cut there and each distinct word is merged once. The new words of an Arrow
batch are merged side by side: their pairs lie in one array, and every step
takes the best pair of each word. Long words have a heap of their own. All new
words are encoded by the sentencepiece library as well, and must come out
alike.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: The mark that stands for a space.
_SPACE = "▁"
#: Letters; the superscript two counts as one in Python, but merges with signs.
_LETTERS = r"[^\W\d_²]++"
#: Space marks with the letters, or with the other signs, after them.
_WORD = re.compile(rf"{_SPACE}*+(?:{_LETTERS}|(?:[^\w{_SPACE}]|[\d_²])++)|{_SPACE}++")
#: Words that a worker remembers before it starts afresh, and the longest of them.
_KNOWN_WORDS, _LONGEST = 800_000, 100
#: Characters that are encoded together, about.
_BATCH = 4_000_000
#: Place in the agenda of a pair that is no piece.
_NEVER = 1 << 30


class PieceIds(dict):
    """Ids of words as 32-bit numbers in bytes. ``learn`` adds words."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        lib, every = self.library, range(self.library.get_piece_size())
        self.bytes = [k for k in every if lib.is_byte(k)]
        plain = [k for k in every if not (lib.is_byte(k) or lib.is_control(k) or lib.is_unknown(k) or lib.is_unused(k))]
        self.ids = {lib.id_to_piece(k): k for k in plain}
        self.scores = {piece: -lib.get_score(k) for piece, k in self.ids.items()}
        if len(self.bytes) != 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        self.cut = _WORD.findall if all(map(_WORD.fullmatch, self.ids)) else lambda text: [text] if text else []
        # Symbols are numbered: 0 for what is in no piece, and between words.
        number = {symbol: k for k, symbol in enumerate(["", *sorted({*self.ids, *"".join(self.ids)})])}
        self.id_of = np.array([self.ids.get(symbol, -1) for symbol in number], np.int32)
        self.of_char = np.zeros(0x110000, np.int64)
        for symbol, k in number.items():
            if len(symbol) == 1:
                self.of_char[ord(symbol)] = k
        order = {score: k for k, score in enumerate(sorted(set(self.scores.values())))}
        pairs = sorted((number[p[:k]] << 32 | number[p[k:]], order[self.scores[p]], number[p])
                       for p in self.ids for k in range(1, len(p)) if p[:k] in number and p[k:] in number)
        self.pairs, self.order, self.joined = np.array([*pairs, (1 << 62, _NEVER, 0)], np.int64).T.copy()

    def merge(self, word: str) -> bytes:
        """Ids of the pieces that ``word``, with marks for spaces, ends as."""
        parts, end, scores = list(word), len(word), self.scores
        before, after = list(range(-1, end)), list(range(1, end + 2))
        # Equal scores go by place; the piece it would be tells an outdated pair.
        agenda = [(scores[pair], left, pair) for left, pair in enumerate(map(add, parts, parts[1:])) if pair in scores]
        heapify(agenda)
        while agenda:
            _, left, both = heappop(agenda)
            right = after[left]
            if right >= end or not parts[left] or parts[left] + parts[right] != both:
                continue
            parts[left], parts[right] = both, ""
            right = after[left] = after[right]
            before[right] = left
            if right < end and (pair := both + parts[right]) in scores:
                heappush(agenda, (scores[pair], left, pair))
            left = before[left]
            if left >= 0 and (pair := parts[left] + both) in scores:
                heappush(agenda, (scores[pair], left, pair))
        ids = []
        for part in filter(None, parts):
            ids += [self.ids[part]] if part in self.ids else [self.bytes[b] for b in part.encode()]
        return array("i", ids).tobytes()

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the agenda and joint symbol of pairs."""
        key = left << 32 | right
        at = np.searchsorted(self.pairs, key)
        known = self.pairs[at] == key
        return np.where(known, self.order[at], _NEVER), np.where(known, self.joined[at], 0)

    def merge_all(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each of ``words`` and its ids, as by ``merge``, in any order."""
        # Behind each word stands a 0, which pairs with nothing.
        symbol = self.of_char[np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)]
        lengths = np.array([len(w) + 1 for w in words], np.int64)
        symbol[np.cumsum(lengths) - 1] = 0
        order, joined = self._pairs(symbol, np.append(symbol[1:], 0))
        active = np.arange(len(words))
        while len(active):
            first = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(order << 32 | np.arange(len(order)), first)
            left, merging = best & 0xFFFFFFFF, best >> 32 < _NEVER
            if not merging.all():
                ids = self.id_of[symbol]
                ids[first + lengths - 1] = 0
                plain, ids = np.minimum.reduceat(ids, first) >= 0, ids.tobytes()
                done = (a[~merging].tolist() for a in (active, 4 * first, 4 * (first + lengths - 1), plain))
                for k, begin, end, known in zip(*done):
                    yield words[k], ids[begin:end] if known else self.merge(words[k])
                stay = np.repeat(merging, lengths)
                left = (np.cumsum(stay) - 1)[left[merging]]
                symbol, order, joined = symbol[stay], order[stay], joined[stay]
                active, lengths = active[merging], lengths[merging]
            stay = np.ones(len(symbol), bool)
            stay[left + 1] = False
            symbol[left] = joined[left]
            symbol, order, joined = symbol[stay], order[stay], joined[stay]
            lengths = lengths - 1
            left -= np.arange(len(left))
            changed = np.concatenate([left, left[left > 0] - 1])
            order[changed], joined[changed] = self._pairs(symbol[changed], symbol[changed + 1])

    def learn(self, words: list[str]) -> None:
        """Add ``words``, and compare them with the library."""
        self.update(self.merge_all([w for w in words if len(w) <= _LONGEST]))
        self.update((w, self.merge(w)) for w in words if len(w) > _LONGEST)
        # The library puts a space before a text, so each word is encoded behind
        # a sign that it cannot merge with.
        leads = ["\n" if word[0].isalpha() else "a" for word in words]
        skip = {lead: len(self.library.encode(lead)) for lead in set(leads)}
        texts = [lead + word.replace(_SPACE, " ") for lead, word in zip(leads, words)]
        for word, lead, ids in zip(words, leads, self.library.encode(texts, num_threads=1)):
            if array("i", ids[skip[lead] :]).tobytes() != self[word]:
                raise ValueError(f"pieces of {word!r} differ from those of the sentencepiece library")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self) > _KNOWN_WORDS:
            self.clear()
        cut = [self.cut(self.library.normalize(text)) for text in texts]
        new = list(set(chain.from_iterable(cut)).difference(self))
        self.learn(new)
        found = [b"".join(map(self.__getitem__, words)) for words in cut]
        for word in new:
            if len(word) > _LONGEST:
                del self[word]
        return found


@lru_cache(maxsize=1)
def _piece_ids(path: str) -> PieceIds:
    """Kept by a worker process from task to task."""
    return PieceIds(path)


def _encode(model: str, end: bool, with_text: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _piece_ids(model)
        last = array("i", [words.library.eos_id()] if end else []).tobytes()
        for batch in batches:
            texts, held, row = [], 0, 0
            for at, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held > _BATCH or at == batch.num_rows:
                    found = [ids + last for ids in words.encode(texts)]
                    offsets = np.cumsum([0, *map(len, found)]) // 4
                    ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                    decoded = [pa.array([words.library.decode(memoryview(f).cast("i").tolist()) for f in found], pa.string())] if with_text else []
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, at - row), ids, *decoded], ["doc_id", "ids", "text"][: 2 + with_text])
                    texts, held, row = [], 0, at

    return encode


def encode_pieces(docs: DataFrame, model: str, end: bool = True, with_text: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs`` (doc_id, text): the ids
    that the sentencepiece library gives the whole text, with its end id if
    ``end``. ``with_text`` adds the ``text`` that they decode to. Null text is
    empty. Repeated rows stay; other columns are ignored.

    ``model`` is a SentencePiece model of the merge type with pieces for single
    bytes, in a file that every executor can read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _encode(os.fspath(model), end, with_text), f"doc_id {kind}, ids array<int>" + ", text string" * with_text)


def _decode(model: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _piece_ids(model).library
        for batch in batches:
            texts = [None if not ids.is_valid else library.decode(ids.values.to_numpy(zero_copy_only=False).tolist()) for ids in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), *batch.column(1).flatten()], ["text", *[f.name for f in batch.schema.field(1).type]])

    return decode


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """The rows of ``encoded`` with the ``text`` that their ``ids`` stand for;
    null ids give null. A ``text`` that is there already is replaced."""
    rest = [c for c in encoded.columns if c != "text"]
    schema = StructType([StructField("text", StringType()), *[encoded.schema[c] for c in rest]])
    return encoded.select("ids", F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row")).mapInArrow(_decode(os.fspath(model)), schema)
