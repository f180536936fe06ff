"""Credentials are hidden where they stand. All of them are made up for the test."""

from __future__ import annotations

from tessera.llm.secrets import find_secrets, redact_secrets

HEX = "0123456789abcdef" * 2


def test_only_found_places_are_hidden(spark, docs_of):
    texts = {
        "secret: international trade and international law": "secret: [SECRET] trade and international law",
        f"😀 é token={HEX} then {HEX}, password = 'hunter2hunter2'.": "😀 é token=[SECRET] then [SECRET], password = '[SECRET]'.",
        f"password={HEX}GH end": "password=[SECRET] end",
        "nothing here": "nothing here", "": "", None: None,
    }
    rows = [(n, text) for n, text in enumerate(texts)] + [(0, next(iter(texts))), (None, "nothing here")]
    clean = redact_secrets(docs_of(rows))
    assert clean.columns == docs_of(rows).columns
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=str) == sorted(((n, texts[t]) for n, t in rows), key=str)


def test_a_key_of_several_owners_is_an_example(spark):
    docs = spark.createDataFrame([(n, f"api_key={HEX}", f"repo{n}", f"owner{n % owners}{owners}") for owners, ids in ((3, range(4)),) for n in ids]
                                 + [(9, "api_key=ownedbyoneonly1", "repo8", "one"), (10, "api_key=ownedbyoneonly1", "repo9", "one")],
                                 "doc_id long, text string, repo string, owner string")
    found = {r.doc_id: r.secrets[0] for r in find_secrets(docs, repository="repo", owner="owner").collect()}
    assert {(found[n].repositories, found[n].owners, found[n].live) for n in range(4)} == {(4, 3, False)}
    assert {(found[n].repositories, found[n].owners, found[n].live) for n in (9, 10)} == {(2, 1, True)}
    assert {r.text for r in redact_secrets(docs, repository="repo", owner="owner").collect()} == {f"api_key={HEX}", "api_key=[SECRET]"}
