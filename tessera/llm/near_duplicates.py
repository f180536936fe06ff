"""Exact Jaccard join of documents on word shingles, by partition signatures.

Two shingle sets that are similar enough differ in at most ``k`` elements. The
domain of shingles is split by hash into parts, so that these ``k`` cannot
spoil all of them: the hash of what a set has in a part is a signature, and
every pair to be found shares one. Small sets, whose parts would hold too
little to tell texts apart, split it twice: each part into three, of which any
two together are a signature, since one of the parts holds a single difference
at most. ``k`` depends on the sizes, so a set signs for every band of sizes
that a pair with it can fall into.

There are more parts than needed, which allows those to be left out that
unrelated sets would share: the emptiest, and those that hold only shingles
found in many texts, as a passage that is quoted often has them. Which shingles
are common is counted on a sample; it decides how many unrelated sets meet,
never which links are found.

Sets that share signatures form groups, and only within these are sets
compared: first by short sketches, which rule out most unrelated pairs and
never a similar one, then the sets of the smaller groups that are left. Links
are transitive for the result, so a group is searched without making pairs: in
a task, sets already linked to each other are skipped. A large group is dealt
out as blocks of bounded size, each pair of blocks being one task's work.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.text import SPACED, byte_views, map_texts, mix, settled, shingles, word_hashes

#: Largest size of a band by its smallest.
_BAND = 3
#: Differences up to which parts are split twice.
_SMALL = 40
#: Shingles of a block of a group, about; a task holds two blocks.
_BLOCK_SHINGLES = 1_000_000
#: Sets on which common shingles are counted, about; how many of them must hold
#: one, and how many such shingles are kept.
_SAMPLE, _OFTEN, _MOST_COMMON = 10_000, 10, 100_000
#: Bits for each key that rows are sifted by, and for all of them at most.
_KEY_BITS, _MOST_BITS = 16, 1 << 27
#: A shingle that is not common weighs more than all common ones of a part.
_RARE = 1 << 20


def differing(total: float, percent: int) -> int:
    """Most elements in which two sets of ``total`` elements together differ
    that share ``percent`` of their union."""
    return int(total * (100 - percent) / (100 + percent) + 1e-9)


def signatures(elements: np.ndarray, percent: int, common: np.ndarray | None = None) -> np.ndarray:
    """Signatures of a set of element hashes; ``common`` has, in order, those
    that many sets hold, and must be the same for all sets.

    Of all signatures for a band, two similar sets have more in common than are
    left out. Each set leaves out those that weigh least, by their hashes if
    they weigh the same; the heaviest that they have in common stays in both,
    since it weighs the same in both. How many a set leaves out depends on its
    own size: no set similar to it differs from it in more than ``most``.
    """
    size = len(elements)
    weight = np.full(size, _RARE)
    if common is not None and len(common):
        weight[common[np.minimum(np.searchsorted(common, elements), len(common) - 1)] == elements] = 1
    spread = mix(elements)
    band = lambda total: int(math.log(total) / math.log(_BAND) + 1e-9)
    found, largest = [], size + int(size * 100 / percent + 1e-6)
    for b in range(band(size + math.ceil(size * percent / 100 - 1e-6)), band(largest) + 1):
        k = differing(_BAND ** (b + 1), percent)
        most = differing(min(_BAND ** (b + 1), largest), percent)
        twice = k <= _SMALL
        outer = k + 1 if twice else k + k // 4 + 1
        parts = 3 * outer if twice else outer
        part = ((elements >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
        total = np.zeros(parts, np.uint64)
        np.add.at(total, part, spread)
        held = np.bincount(part, weight, minlength=parts)
        if twice:  # a part without its first, second or third third
            total, held = ((x.reshape(-1, 3).sum(axis=1, keepdims=True) - x.reshape(-1, 3)).ravel() for x in (total, held))
            # A first difference in a part spoils two signatures, a second one the third.
            spare = parts - 2 * most - 1
        else:
            spare = parts - most - 1
        sign = mix(total + np.uint64(b * 1_000_003) + np.arange(parts, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        found.append(sign[np.lexsort((sign, held))[spare:]])
    return np.concatenate(found)


def sketch(elements: np.ndarray) -> np.ndarray:
    """A byte for each of some parts of the domain, fewer than the set has
    elements. Sets differ in at least as many elements as their sketches in
    bytes; the longer sketch folds to the length of the shorter."""
    parts = 1 << max(3, len(elements).bit_length() - 1)
    part = ((elements >> np.uint64(8)) & np.uint64(parts - 1)).astype(np.int64)
    return np.bincount(part, mix(elements) >> np.uint64(56), minlength=parts).astype(np.int64).astype(np.uint8)


def sifted(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``rows`` with the column ``maybe``: false only where ``key`` is not in
    the first column of ``keys``, and for few others true.

    A join can thus leave most long rows where they are. Every task gets a bit
    for each hash of a key; 16 MB are enough for any number of keys, but rule
    out fewer rows if there are many.
    """
    keys = keys.select(F.xxhash64(keys.columns[0]).alias("slot"))
    bits = max(1 << 15, min(_MOST_BITS, 1 << (_KEY_BITS * keys.count()).bit_length()))
    slot = F.pmod(F.xxhash64(key), F.lit(bits))
    places = lambda slot: [F.shiftright(slot, 15).alias("part"), F.pmod(slot, F.lit(1 << 15)).alias("place")]
    maps = keys.select(*places(F.pmod("slot", F.lit(bits)))).groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits"))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(place div 8 as int) + 1, 1)")), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, F.pmod("place", F.lit(8)).cast("int")) == 1, F.lit(False))
    return rows.select("*", *places(slot)).join(F.broadcast(maps), "part", "left").select(*rows.columns, found.alias("maybe"))


def _elements(text: np.ndarray, width: int) -> np.ndarray:
    return np.unique(shingles(word_hashes(text, SPACED), width))


def _content(elements: np.ndarray) -> int | None:
    """One hash for the whole set; none for an empty one."""
    return int(mix(elements.sum(keepdims=True) + np.uint64(len(elements))).view(np.int64)[0]) if len(elements) else None


def _contents(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = ((len(e), _content(e), sketch(e).tobytes()) for e in (_elements(t, width) for t in byte_views(batch.column(1))))
            sizes, keys, sketches = zip(*sets) if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), batch.column(2), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "content", "version", "sketch"])

    return contents


def _shingles(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in byte_views(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(_elements(text, width).view(np.int64))], ["element"])

    return each


def _common_shingles(named: DataFrame, plain: DataFrame, width: int) -> np.ndarray:
    """Shingles that many of a sample of different sets hold, in order."""
    part = min(1.0, _SAMPLE / max(1, plain.count()))
    chosen = (plain.where("content is not null").where(F.pmod("content", F.lit(1 << 30)) < int(part * (1 << 30)))
              .groupBy("content").agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
    found = (map_texts(named.join(F.broadcast(chosen), "doc_id", "left_semi").select("text"), _shingles(width), "element long")
             .groupBy("element").count().where(F.col("count") >= _OFTEN).orderBy(F.desc("count"), "element").limit(_MOST_COMMON))
    return np.sort(np.array([r.element for r in found.select("element").collect()], np.int64).view(np.uint64))


def _signs(width: int, percent: int, common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batch_of(keys: list[int], signs: list[np.ndarray]) -> pa.RecordBatch:
        content = np.repeat(np.array(keys, np.int64), [len(s) for s in signs])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(signs).view(np.int64)), pa.array(content)], ["sign", "content"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task sign once
        for batch in batches:
            keys, signs, held = [], [], 0
            for text in byte_views(batch.column(0)):
                elements = _elements(text, width)
                key = _content(elements)
                if key is None or key in seen:
                    continue
                seen.add(key)
                keys.append(key)
                signs.append(signatures(elements, percent, common))
                held += len(signs[-1])
                if held > 500_000:
                    yield batch_of(keys, signs)
                    keys, signs, held = [], [], 0
            if keys:
                yield batch_of(keys, signs)

    return sign


def _sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_elements(t, width) for t in byte_views(batch.column(0))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_content, found), pa.int64()), pa.array([e.tobytes() for e in found], pa.binary())], ["content", "elements"])

    return sets


def _apart(sketches: list[np.ndarray], sizes: np.ndarray, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """In how many bytes a sketch differs from others before it; sets are in
    the order of their sizes."""
    lengths = np.array([len(s) for s in sketches])
    tables = {}
    for length in np.unique(lengths).tolist():
        begin, end = np.searchsorted(lengths, [length, length + 1])
        end = int(np.searchsorted(sizes, sizes[end - 1] * 100 / percent + 1e-6, side="right"))
        tables[length] = begin, np.stack([s.reshape(-1, length).sum(axis=0, dtype=np.uint8) for s in sketches[begin:end]])

    def apart(row: int, others: np.ndarray) -> np.ndarray:
        begin, table = tables[int(lengths[others[0]])]
        return (table[others - begin] != table[row - begin]).sum(axis=1)

    return apart


def link_sets(sketches: list[np.ndarray], sizes: np.ndarray, side: np.ndarray, percent: int, sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links between similar enough sets, as many as it takes to join all that
    are linked; without ``sets``, between those that may be by their sketches.
    Only pairs of different ``side`` count, or all if one side is there."""
    order = np.argsort(sizes, kind="stable")
    sizes, side = sizes[order], side[order]
    apart = _apart([sketches[k] for k in order], sizes, percent)
    both = side.min() != side.max()
    root, links = np.arange(len(order)), []
    for row in range(1, len(order)):
        low = int(np.searchsorted(sizes[:row], math.ceil(sizes[row] * percent / 100 - 1e-9)))
        other = low + np.flatnonzero((root[low:row] != root[row]) & ((side[low:row] != side[row]) | (not both)))
        if len(other):
            other = other[apart(row, other) <= (sizes[other] + sizes[row]) * ((100 - percent) / (100 + percent)) + 1e-9]
        for k in other:
            if root[k] == root[row]:
                continue
            if sets is not None:
                shared = len(np.intersect1d(sets[order[k]], sets[order[row]], assume_unique=True))
                if 100 * shared < percent * (sizes[k] + sizes[row] - shared):
                    continue
            links.append((int(order[k]), int(order[row])))
            root[root == root[k]] = root[row]
    return links


def _link_blocks(percent: int) -> Callable[[pa.Table], pa.Table]:
    def link(block: pa.Table) -> pa.Table:
        content = block.column("content").to_pylist()
        arrays = lambda name, kind: [np.frombuffer(e.as_py(), kind) for e in block.column(name)]
        sets = arrays("elements", np.uint64) if "elements" in block.column_names else None
        links = link_sets(arrays("sketch", np.uint8), block.column("n_shingles").to_numpy(), block.column("side").to_numpy(), percent, sets)
        return pa.table({"a": pa.array([content[i] for i, _ in links], pa.int64()), "b": pa.array([content[j] for _, j in links], pa.int64())})

    return link


def _linked(members: DataFrame, percent: int, sets: DataFrame | None = None) -> DataFrame:
    """``components`` of the links between ``members`` (content, n_shingles,
    sketch, component) of a component."""
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / _BLOCK_SHINGLES).cast("int").alias("blocks"))
    # Every pair of blocks of a group is one task's work; a set goes to each
    # pair that has its own block.
    dealt = (members.join(blocks, "component")
             .withColumn("side", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("blocks", "other"))
    dealt = dealt.join(sets, "content") if sets is not None else dealt
    return components(dealt.groupBy("component", "low", "high").applyInArrow(_link_blocks(percent), "a long, b long")).withColumnRenamed("node", "content")


def _classes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``version`` (a hash of the text) and
    ``class`` of every row; linked rows have the same class, those without an
    id or a shingle none."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    named = docs.where("doc_id is not null")
    plain = settled(map_texts(docs, _contents(width), f"doc_id {kind}, n_shingles long, content long, version long, sketch binary")
                    .withColumn("content", F.expr("if(doc_id is null, null, content)")))

    # Each set is paired with the first of those that share a signature.
    common = _common_shingles(named, plain, width)
    signed = map_texts(named.select("text"), _signs(width, percent, common), "sign long, content long")
    first = F.first("content").over(Window.partitionBy("sign").orderBy("content"))
    groups = components(signed.select(F.col("content").alias("a"), first.alias("b"))).withColumnRenamed("node", "content")

    # A row for each set of a group, with one of its documents.
    one = plain.where("content is not null").select("content", F.struct("doc_id", "n_shingles", "sketch").alias("one"))
    members = settled(one.join(groups, "content").groupBy("content", "component").agg(F.min("one").alias("one")).select("content", "component", "one.*"))
    groups = _linked(members, percent)
    members = settled(members.drop("component").join(groups, "content"))
    texts = sifted(named.select("doc_id", "text"), F.col("doc_id"), members.select("doc_id")).where("maybe")
    sets = map_texts(texts.join(members.select("doc_id"), "doc_id", "left_semi").select("text"),
                     _sets(width), "content long, elements binary").dropDuplicates(["content"])
    linked = _linked(members, percent, sets)
    return plain.join(linked, "content", "left").select("doc_id", "n_shingles", "version", F.coalesce("component", "content").alias("class"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, ``n_shingles``
    (distinct shingles of ``width`` white-space separated words, A-Z
    lower-cased) and ``component_id``, the smallest ``doc_id`` reachable by
    links. Documents are linked when their sets share at least ``percent`` of
    their union.

    A shorter document is one shingle; without words or text it has none and
    keeps its own id. Equal sets count as linked; repeated rows stay; a row
    without an id is linked with nothing. Other columns are ignored. Shingles and sets are compared by 64-bit hashes.
    """
    classed = _classes(docs, width, percent)
    least = classed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return classed.join(least, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) with one document of
    each group that ``near_duplicates`` links: the one with the smallest id.

    Different texts with the same id are different documents. A row with the
    id and text of another is dropped; rows without an id all stay.
    """
    alone = lambda c: F.when(F.col("class").isNull(), F.col(c)).alias(c)
    named = settled(_classes(docs, width, percent).where("doc_id is not null")
                    .select(F.struct("class", alone("doc_id"), alone("version")).alias("group"), F.struct("doc_id", "version").alias("name")))
    groups = named.groupBy("group").agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("rows"))
    several = settled(named.join(groups.where("rows > 1").select("group"), "group").select("name"))
    # Only rows that may have a copy are sent to be compared with those to keep.
    version = F.xxhash64("text")
    rows = docs.select(F.struct("doc_id", version.alias("version")).alias("name"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = sifted(rows, F.col("name"), several)
    single = F.col("name.doc_id").isNull() | ~F.col("maybe")
    kept = rows.where(~single).join(groups.select("name"), "name", "left_semi").dropDuplicates(["name"])
    return rows.where(single).select("row.*").unionAll(kept.select("row.*"))
