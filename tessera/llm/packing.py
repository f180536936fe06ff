"""Packs tokenized documents into sequences of fixed length.

Documents are cut into full windows and one shorter rest. Only the number of
rests of each length matters for packing, and there are fewer lengths than
the window has tokens, so the plan is made from a small histogram: for every
sequence, a subset-sum over the remaining lengths (a bitset whose bit ``s``
says that some rests add up to ``s``) finds the fullest reachable sum, the
lengths behind it are traced back, and the same filling is repeated while
every length in it lasts. The rests themselves never meet: each is numbered
within its length, and its number says which sequence and offset it gets.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text import map_texts, settled

#: Words whose ids a task remembers before it starts afresh.
_KNOWN_WORDS = 300_000
#: Letters that lower-case alike everywhere, and signs behind them.
_LETTERS_AND_SIGNS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]++)([!-&(-/:-@\[-`{-~]*+)")
#: Texts are taken apart in blocks of about this many characters.
_BLOCK = 1 << 20


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers; each
    distinct white-space separated word is encoded once. It needs a tokenizer
    that never joins text across a space.

    If the tokenizer lower-cases and splits letters from signs, as a few
    trial words show, a word of letters and signs is put together from its
    two parts, and letters go straight to the tokenizer's model.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = {k: as_bytes.pre_tokenize_str(chr(k))[0][0] for k in range(0xDF, 0x100)}
        self.split = True
        trial = ["Über,", "word", "École...", "ÑANDÚ!!", "It)", "straße"]
        self.split = all(self[w] == self._whole(w) for w in trial)
        self.clear()

    def _whole(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        match = _LETTERS_AND_SIGNS.fullmatch(word) if self.split else None
        if match is None:
            ids = self._whole(word)
        else:
            letters, signs = match[1].lower(), match[2]
            if letters == word:
                mapped = word if word.isascii() else word.translate(self.as_bytes)
                ids = array("I", [t.id for t in self.tokenizer.model.tokenize(mapped)]).tobytes()
            else:
                ids = self[letters] + self[signs] if signs else self[letters]
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        text = text.replace("\n", " ")
        parts, begin = [], 0
        while begin <= len(text):
            end = text.find(" ", begin + _BLOCK) if len(text) - begin > _BLOCK else -1
            end = len(text) if end < 0 else end
            parts.append(b"".join(map(self.__getitem__, text[begin:end].split(" "))))
            begin = end + 1
        return b"".join(parts)


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    """Kept by a worker process from task to task."""
    return WordIds(path)


def _pieces(tokenizer: str, end_id: int, window: int, payload: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    last = ("ids", pa.binary()) if payload else ("ids_crc32", pa.int64())
    fields = [("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), last]

    def batch_of(doc_ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
        row, *columns = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(row)), *[pa.array(c, kind) for c, (_, kind) in zip(columns, fields)]],
            ["doc_id", *[name for name, _ in fields]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer)
        for batch in batches:
            rows, held = [], 0
            for row, text in enumerate(batch.column(1)):
                ids = words.encode(text.as_py() or "") + end_id.to_bytes(4, "little")
                for start in range(0, len(ids), 4 * window):
                    piece = ids[start : start + 4 * window]
                    rows.append((row, start // 4, len(piece) // 4, len(ids) // 4, piece if payload else zlib.crc32(piece)))
                held += len(ids)
                if held > 4_000_000:
                    yield batch_of(batch.column(0), rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(batch.column(0), rows)

    return cut


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048, with_ids: bool = True) -> DataFrame:
    """Tokenize whole ``docs`` (doc_id, text; null text is empty), end each
    with ``end_id`` and cut it into pieces of ``window`` tokens and a rest.

    Returns per piece ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit
    ids as binary), or their ``ids_crc32`` with ``with_ids=False``, where the
    tokens themselves are not needed. ``tokenizer`` is a file for the
    ``tokenizers`` library that every executor can read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    last = "ids binary" if with_ids else "ids_crc32 long"
    return map_texts(
        docs.select("doc_id", "text"), _pieces(os.fspath(tokenizer), end_id, window, with_ids), f"doc_id {kind}, start long, length long, doc_tokens long, {last}")


def plan_fillings(counts: dict[int, int], window: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Fill windows with rests: ``counts[length]`` of each length.

    Returns fillings as ``([(length, how many), ...], times)``. Each filling
    is the fullest that the lengths left allow and contains the longest rest
    left; it is repeated as often as all its lengths last, so there are few
    more fillings than lengths.
    """
    left, fillings = dict(counts), []
    while left:
        longest = max(left)
        room = window - longest
        # reach[i]: sums reachable with the first i length parts, as bits.
        parts, reach, mask = [], [1], (1 << (room + 1)) - 1
        for length in sorted(left, reverse=True):
            spare = min(left[length] - (length == longest), room // length)
            take = 1
            while spare > 0:
                take = min(take, spare)
                parts.append((length, take))
                reach.append((reach[-1] | reach[-1] << length * take) & mask)
                spare -= take
                take *= 2
            if reach[-1] >> room:
                break
        total = reach[-1].bit_length() - 1
        used = {longest: 1}
        for (length, take), before in zip(reversed(parts), reversed(reach[:-1])):
            if not before >> total & 1:
                used[length] = used.get(length, 0) + take
                total -= length * take
        times = min(left[length] // n for length, n in used.items())
        fillings.append((sorted(used.items(), reverse=True), times))
        for length, n in used.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return fillings


def place_pieces(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` with a ``length`` of 1
    to ``window``: pieces of one sequence lie end to end from offset 0 and
    hold at most ``window`` tokens. Other columns stay as they are; an empty
    table stays empty.
    """
    spark = pieces.sparkSession
    pieces = settled(pieces.withColumn("_row", F.monotonically_increasing_id()))
    # Number the pieces of a length: within runs of 4,096 rows first, then the
    # counts of earlier runs are added, so no length meets in one task.
    keyed = pieces.withColumn("_part", F.shiftright("_row", 12))
    counts = keyed.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    by_length = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = keyed.withColumn("_in_part", F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1)
    table: dict[int, list[dict[str, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for filling, times in plan_fillings(by_length, window):
        offset = 0
        for length, n in filling:
            table.setdefault(length, []).append({"first": taken.get(length, 0), "n": n, "sequence": sequence, "offset": offset})
            taken[length] = taken.get(length, 0) + n * times
            offset += length * n
        sequence += times
    slot = pa.struct([(name, pa.int64()) for name in ("first", "n", "sequence", "offset")])
    # An Arrow table needs no Python workers, which executors would keep beside those that tokenize.
    slot_rows = spark.createDataFrame(pa.table({"length": pa.array(table, pa.int64()), "_slots": pa.array(table.values(), pa.list_(slot))}))
    placed = (numbered.join(before, ["length", "_part"]).join(F.broadcast(slot_rows), "length")
              .withColumn("_number", F.col("_before") + F.col("_in_part"))
              .withColumn("_slot", F.element_at(F.filter("_slots", lambda s: s["first"] <= F.col("_number")), -1))
              .withColumn("_k", F.col("_number") - F.col("_slot.first")))
    return placed.select(
        *[F.col(f"`{c}`") for c in pieces.columns if c != "_row"],
        (F.col("_slot.sequence") + F.floor(F.col("_k") / F.col("_slot.n"))).cast("long").alias("sequence_id"),
        (F.col("_slot.offset") + F.col("_k") % F.col("_slot.n") * F.col("length")).cast("long").alias("offset"))
