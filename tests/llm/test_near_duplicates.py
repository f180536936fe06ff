"""What the search for near copies sends around stays small."""

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.near_duplicates import sifted, signatures


def test_a_set_has_fewer_signatures_than_two_fifths_of_its_size():
    sizes = range(200, 2000, 50)
    found = [len(signatures(np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64), 80)) / n for n in sizes]
    assert np.mean(found) < 0.4 and min(found) > 0.2


def test_sifting_keeps_every_key_and_few_others(spark):
    rows = spark.range(-5000, 5000).select(F.when(F.col("id") != 7, F.col("id")).alias("id"), F.lit("a row").alias("text"))
    keys = rows.where("id % 10 = 0 or id is null").select("id")
    found = sifted(rows, F.col("id"), keys)
    assert found.columns == ["id", "text", "maybe"] and found.count() == 10_000
    maybe = {r.id for r in found.where("maybe").collect()}
    assert {r.id for r in keys.collect()} <= maybe and len(maybe) < 2000
    assert sifted(rows, F.col("id"), keys.where("false")).where("maybe").count() == 0
