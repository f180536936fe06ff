"""Whole texts as byte arrays inside Arrow tasks, and 64-bit word hashes.

Words are runs of bytes that a 256-entry table marks. UTF-8 keeps every byte
of a non-ASCII character at 0x80 or above, so such a table splits text just
as the matching character class does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tessera.plans.workspace import settled

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _table(excluded: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for first, last in excluded:
        table[first : last + 1] = False
    return table


#: ``[^\x20\x09-\x0D]+``: anything between ASCII white space.
SPACED = _table([(0x20, 0x20), (0x09, 0x0D)])
#: ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+`` on lower-cased text: digits, a-z, non-ASCII.
ALPHANUMERIC = _table([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])

#: Texts are hashed in blocks of about this many bytes, cut between words.
BLOCK = 1 << 21
#: Bytes of rows that a task gets at a time, about, and Spark's setting for it.
SENT_BYTES = 4 << 20
SENT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_random = np.random.default_rng(20240229)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (an invertible step)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def map_texts(rows: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow(task, schema)``, with rows that hold whole texts sent
    a few megabytes at a time.

    By itself Spark sends up to 10,000 rows or 64 MB at once, and an executor
    holds them several times over for each of its tasks. The limit is a setting
    of the session and stays set; one that the session has already is kept.
    """
    conf = rows.sparkSession.conf
    if conf.get(SENT_SETTING, None) is None:
        conf.set(SENT_SETTING, SENT_BYTES)
    return rows.mapInArrow(task, schema)


def byte_views(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text of an Arrow string column as a view of its UTF-8 bytes;
    null gives an empty view."""
    wide = column.type in (pa.large_string(), pa.large_binary())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield data[start:end]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd number modulo 2**64, and of its inverse."""
    if len(_POWERS["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def word_bounds(text: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last byte of every word."""
    inside = np.zeros(len(text) + 2, dtype=bool)
    inside[1:-1] = table[text]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _cut(text: np.ndarray, table: np.ndarray) -> Iterator[np.ndarray]:
    while len(text) > BLOCK:
        gaps = np.flatnonzero(~table[text[BLOCK // 2 : BLOCK]])
        if len(gaps):
            at = BLOCK // 2 + int(gaps[-1])
        else:
            gaps = np.flatnonzero(~table[text[BLOCK:]])
            at = BLOCK + int(gaps[0]) if len(gaps) else len(text)
        yield text[:at]
        text = text[at:]
    yield text


def word_hashes(text: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, A-Z lower-cased, in text order."""
    found = []
    for block in _cut(text, table):
        block = LOWER[block]
        starts, ends = word_bounds(block, table)
        up, down = _powers(len(block) + 1)
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[block] * up[:-1], out=total[1:])
        found.append(mix((total[ends] - total[starts]) * down[starts]))
    return found[0] if len(found) == 1 else np.concatenate(found)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, repeats included; a
    shorter text is one shingle, a text without words has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + len(total)]
    return mix(total + np.uint64(size))
