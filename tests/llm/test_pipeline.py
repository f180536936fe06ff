"""Odd rows go through every pipeline stage, and each stage acts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.text import SENT_SETTING


def test_stages_on_the_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, odd_dir)
    assert kept.columns == docs.columns
    assert kept.count() == docs.where(r"text rlike '\\p{L}'").count()
    assert kept.where("lang is null").count() == 0


def test_copies_from_four_fifths_are_dropped(spark, docs_of):
    text = lambda word, new: " ".join([*[f"{word}{k}" for k in range(104 - new)], *[f"new{word}{k}" for k in range(new)]])
    docs = docs_of([(1, text("a", 0)), (2, text("a", 11)), (3, text("b", 0)), (4, text("b", 12))])  # 89 of 111 shingles, 88 of 112
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_copies(spark, docs, "").collect()} == {1, 3, 4}


def test_copies_stage_keeps_rows_without_id_and_texts_that_share_one(spark, docs_of):
    rows = [(None, "no id here"), (None, "nor has this one"), (1, "one text"), (1, "quite another text"), (1, "one text"), (2, "one text"), (3, None), (3, None), (4, "")]
    docs = docs_of(rows)
    kept = corpus_pipeline.keep_one_of_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([*rows[:4], (3, None), (4, "")], key=str)


def test_rows_without_id_are_cleaned_too(spark, docs_of, tmp_path):
    passage = " ".join(f"item{k}" for k in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # The credential is made up for the test.
    docs = docs_of([(None, passage), (None, "password=hunter2hunter2"), (5, "clean"), (5, passage)])
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.text for r in corpus_pipeline.hide_secrets(spark, kept, str(tmp_path)).collect()) == ["clean", "password=[SECRET]"]


def test_rows_to_keep_as_they_are_stay_where_they_are(spark, docs_of, tmp_path):
    passage = " ".join(f"item{k}" for k in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # The credential is made up for the test.
    docs = docs_of([(k, f"clean text {k}") for k in range(40)] + [(40, passage), (41, "password=hunter2hunter2")])
    docs = docs.repartition(7).withColumn("place", F.spark_partition_id()).localCheckpoint()
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        for stage, gone in ((corpus_pipeline.drop_contaminated, 40), (corpus_pipeline.hide_secrets, None)):
            rows = stage(spark, docs, str(tmp_path)).withColumn("now", F.spark_partition_id()).collect()
            assert {r.doc_id for r in rows} == set(range(42)) - {gone}
            assert all(r.place == r.now for r in rows if r.doc_id < 40)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_texts_are_sent_a_few_megabytes_at_a_time(spark, docs_of):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["rows", "bytes"])

    docs = docs_of([(k, f"text {k}") for k in range(3000)]).coalesce(1).withColumn("text", F.repeat("text", 1000))
    before = spark.conf.get(SENT_SETTING, None)
    try:
        for own, least, most in ((None, 2_000_000, 6_000_000), ("1m", 500_000, 1_500_000)):  # a limit of the session's own is kept
            spark.conf.unset(SENT_SETTING) if own is None else spark.conf.set(SENT_SETTING, own)
            corpus_pipeline.cut_documents(docs, "")
            sent = docs.select("text").mapInArrow(sizes, "rows long, bytes long").collect()
            assert sum(r.rows for r in sent) == 3000
            assert least < max(r.bytes for r in sent) < most
    finally:
        spark.conf.unset(SENT_SETTING) if before is None else spark.conf.set(SENT_SETTING, before)
