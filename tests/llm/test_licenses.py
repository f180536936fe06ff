"""Longer notices count only where a text follows them."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.llm.licenses import NOTICES, find_licenses


def test_notices_must_be_followed(spark, docs_of):
    gpl = NOTICES[3][0].split()
    docs = docs_of([(1, "general public license " * 5), (2, " ".join(gpl)), (3, "It is " + " ".join([*gpl[:7], "new", *gpl[7:]]) + " only"),
                    (4, " ".join(" ".join(gpl[k : k + 3]) for k in range(6, -1, -1)))])
    found = {r.doc_id: (r.labels, r.first) for r in find_licenses(docs).select("doc_id", F.col("places.label").alias("labels"), F.col("places.first").alias("first")).collect()}
    assert found[1][0] == found[4][0] == []
    assert found[2] == (["gpl-3"], [0]) and found[3] == (["gpl-3"], [2])
