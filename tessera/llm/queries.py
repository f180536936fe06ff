"""Each corpus operator applied to a folder of Parquet tables with production
settings, its result put into flat columns that are easy to compare.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text)
and ``embeddings`` (vec_id, embedding). A classifier's learning leaves out a
fold of the documents, marked ``held_out`` in its result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import contaminated, find_benchmark_passages
from tessera.llm.infilling import fill_in_middle, restored
from tessera.llm.languages import identify_languages, train_languages
from tessera.llm.learning import fold
from tessera.llm.licenses import find_licenses
from tessera.llm.manifest import build_manifest, fold_path, path_hash, row_hash
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.neighbours import nearest_neighbours
from tessera.llm.packing import cut_documents, place_pieces
from tessera.llm.pages import main_texts
from tessera.llm.pieces import encode_pieces
from tessera.llm.quality import score_quality, train_quality
from tessera.llm.secrets import find_secrets
from tessera.llm.toxicity import score_toxicity, train_toxicity
from tessera.plans.workspace import table_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(folds: int, left_out: int) -> Column:
    return F.coalesce(fold(F.col("doc_id"), folds) == left_out, F.lit(False))


def _joined(values: Column) -> Column:
    return F.array_join(values, ",")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; ``predicted`` from a score of 0.3."""
    docs, labels = _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels")
    model = train_toxicity(docs, labels.where(~_held_out(4, 2)))
    return score_toxicity(docs, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return main_texts(_read(spark, tables_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every tokenized document lies in sequences of 2,048
    tokens, with a checksum of its token ids."""
    pieces = cut_documents(_read(spark, tables_dir, "documents"), tokenizer_file(), with_ids=False)
    return place_pieces(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in a benchmark, and in which items."""
    found = find_benchmark_passages(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(_joined(F.col("items")), 256).alias("items_sha256"), contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document."""
    docs = _read(spark, tables_dir, "documents")
    model = train_languages(docs.where(~_held_out(3, 1)))
    return identify_languages(docs, model).select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = _read(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; ``predicted`` from a score of 0.7."""
    docs, labels = _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels")
    model = train_quality(docs, labels.where(~_held_out(4, 2)))
    return score_quality(docs, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(_read(spark, tables_dir, "documents"), width=3, percent=90)


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases of every document (``base_labels`` and their places),
    and with the longer notices all its licence ``labels``."""
    places = find_licenses(_read(spark, tables_dir, "documents"))
    exact = F.filter("places", lambda p: p["exact"])
    first = F.transform(exact, lambda p: p["first"].cast("long"))
    labels = lambda found: _joined(F.array_sort(F.array_distinct(F.transform(found, lambda p: p["label"]))))
    return places.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(exact).cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"), F.array_max(first).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: how many of each kind, and where."""
    found = find_secrets(_read(spark, tables_dir, "documents"))
    kinds = ("assign", "access", "hex")
    base = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    spans = lambda secrets: _joined(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in kinds], F.sha2(spans(base), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's subword pieces, end id included, and of
    the text that they decode to."""
    pieces = encode_pieces(_read(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), with_text=True)
    return pieces.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's hash, the roots above it and its proof, and whether a
    copy still leads to the root: one in which every other document lost its
    line breaks."""
    docs = _read(spark, tables_dir, "documents")
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    written = lambda text: row_hash([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    leaves = docs.select("doc_id", "source", written(F.col("text")).alias("leaf"), written(text).alias("copy"))
    return build_manifest(leaves).withColumn("folded_root", fold_path(F.col("copy"), F.col("path"))).select(
        "doc_id", "leaf", "subroot", "root", path_hash(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def infilling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was rearranged to fill in its middle, with checksums
    of the result and of the text restored from it."""
    found = fill_in_middle(_read(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
