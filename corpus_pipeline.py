"""Turns the raw documents of a folder of tables into packed training
sequences: text in a known language, one document of each group of near
copies, without benchmark passages and credentials.

Each stage takes the documents that the one before it kept and returns the
same columns; the last returns token sequences. ``run`` writes every stage's
result to the session's shared checkpoint folder and reads it back, so a stage
never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import contaminated, find_benchmark_passages
from tessera.llm.languages import identify_languages, train_languages
from tessera.llm.near_duplicates import sifted, without_copies
from tessera.llm.packing import cut_documents, place_pieces
from tessera.llm.queries import tokenizer_file
from tessera.llm.secrets import redact_secrets
from tessera.llm.text import settled
from tessera.plans.workspace import new_job_folder, table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: without text or without a letter. The
    rest get the language found as ``lang`` if they had none."""
    found = identify_languages(docs, train_languages(docs), with_rows=True).where("lang_pred != 'und'")
    column = {c: F.col("row")[c] for c in docs.columns}
    column["lang"] = F.coalesce(column["lang"], F.col("lang_pred"))
    return found.select(*[value.alias(c) for c, value in column.items()])


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies
    (80 in 100 of their five-word shingles in common), and all without an id."""
    return without_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in a benchmark."""
    # Texts are told apart by their hash, as ids may be missing or shared.
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = find_benchmark_passages(texts, spark.read.parquet(table_path(sf_dir, "benchmark")))
    bad = settled(found.where(contaminated(F.size("hit_words"), F.col("n_words"))).select(F.col("doc_id").alias("version")).distinct())
    # Only documents that may be among these are sent to be compared with them.
    rows = sifted(docs.select(F.xxhash64("text").alias("version"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")), F.col("version"), bad)
    return rows.where("not maybe").select("row.*").unionAll(rows.where("maybe").join(bad, "version", "left_anti").select("row.*"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live-looking credentials in the texts."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, laid out in sequences of 2,048."""
    return place_pieces(cut_documents(docs, tokenizer_file()))


STAGES = [
    ("language", keep_known_languages),
    ("copies", keep_one_of_copies),
    ("benchmark", drop_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_job_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
