"""Rearranges texts for training models to fill in a missing middle.

A text is cut after two random units, a unit being a run of letters A-Z or any
other single character. Where a unit ends is looked up in a learned index: the
ends of a text's units grow almost evenly, so a few straight lines predict the
end from the unit's number to within a fixed error. What the lines miss by is
stored as a byte for each unit and makes the prediction exact. The index takes
a sixth to an eighth of the memory of the ends themselves, and any number of
cuts can be read from it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from struct import unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import byte_views

#: Marks before a text's prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Farthest that a line may be off, so that what it misses by fits a byte.
_ERROR = 126
#: Bytes of texts in an Arrow batch, about.
_BATCH = 4_000_000

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = True


def unit_ends(text: np.ndarray) -> np.ndarray:
    """The byte after each unit of a UTF-8 text."""
    if not len(text):
        return np.empty(0, np.int64)
    letter = _LETTERS[text]
    inside = (text[1:] & 0xC0) == 0x80
    inside |= letter[1:] & letter[:-1]
    return np.append(np.flatnonzero(~inside) + 1, len(text))


class RankIndex:
    """Exact values of a rising sequence by their rank, kept as line segments
    and one byte a value."""

    def __init__(self, values: np.ndarray, error: int = _ERROR):
        starts, bases, slopes = [], [], []
        begin, stretch = 0, 1024
        while begin < len(values):
            # From the segment's first value, every further one narrows the
            # slopes that stay within the error; it ends where none is left.
            ahead = values[begin + 1 : begin + stretch] - values[begin]
            steps = np.arange(1, len(ahead) + 1)
            least = np.maximum.accumulate((ahead - error) / steps)
            most = np.minimum.accumulate((ahead + error) / steps)
            fits = int(np.argmax(least > most)) if len(ahead) and least[-1] > most[-1] else len(ahead)
            if fits == len(ahead) and begin + stretch < len(values):
                stretch *= 2
                continue
            starts.append(begin)
            bases.append(values[begin])
            slopes.append((least[fits - 1] + most[fits - 1]) / 2 if fits else 0.0)
            begin += fits + 1
            stretch = max(1024, 2 * fits)
        self.starts, self.bases, self.slopes = np.array(starts, np.int64), np.array(bases, np.int64), np.array(slopes)
        self.missed = (values - self._predicted(np.arange(len(values)))).astype(np.int8)

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.starts, ranks, side="right") - 1
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)

    def __len__(self) -> int:
        return len(self.missed)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self._predicted(ranks) + self.missed[ranks]


def _arrange(seed: int, rate: int, suffix_first: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"]

    def arranged(doc_id, text: np.ndarray) -> tuple:
        ends = np.append(0, unit_ends(text))
        n = len(ends) - 1
        first, second, chance, order = unpack(">4I", sha256(f"{seed}:{doc_id}".encode()).digest()[:16])
        whole = text.tobytes()
        if not n or chance % 100 >= rate or any(mark in whole for mark in (PREFIX, SUFFIX, MIDDLE)):
            return n, "plain", None, None, whole
        a, b = RankIndex(ends)[np.sort([first % (n + 1), second % (n + 1)])].tolist()
        prefix, middle, suffix = whole[:a], whole[a:b], whole[b:]
        chars = (int(np.count_nonzero((part & 0xC0) != 0x80)) for part in (text[:a], text[a:b]))
        if order % 100 < suffix_first:
            return n, "spm", *chars, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
        return n, "psm", *chars, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held, row = [], 0, 0
            for at, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), byte_views(batch.column(1))), 1):
                rows.append(arranged(doc_id, text))
                held += len(text)
                if held > _BATCH or at == batch.num_rows:
                    n, form, prefix, middle, output = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(row, at - row), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                         pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())], names)
                    rows, held, row = [], 0, at

    return arrange


def fill_in_middle(docs: DataFrame, seed: int = 1, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, ``n_units``,
    ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged ``output``.

    ``rate`` in 100 texts are cut, at places that depend on ``seed`` and the id
    alone. Of these, ``suffix_first`` in 100 have the ``form`` ``spm``: marked
    suffix, prefix and middle; the rest are ``psm``: prefix, suffix and middle.
    Others stay as they are (``plain``, with null lengths), as do empty texts
    and those that hold one of the marks. Null text is empty, and a null id
    counts as the text ``None``. Repeated rows stay; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _arrange(seed, rate, suffix_first),
        f"doc_id {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    parts = F.split(output, "<[PSM]>", -1)  # nothing stands before the first mark
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
