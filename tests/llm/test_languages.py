"""Language labels: forward-backward against all label sequences, and what is
learned from small tables."""

from itertools import product

import numpy as np

from tessera.llm.languages import forward_backward, identify_languages, train_languages

TEXTS = {"en": "the house and the garden were that which should have been there", "fr": "les maisons étaient où nous avions toujours été",
         "xx": "zqa qzza zzaq qqaz azzq qaza"}


def test_forward_backward_equals_all_label_sequences():
    random = np.random.default_rng(2)
    emissions, switch, start = random.normal(size=(6, 3)), random.normal(size=(3, 3)), random.normal(size=3)
    begins = np.array([True, False, False, False, True, False])
    chances, moves = forward_backward(emissions, begins, switch, start, block=2)
    expected, expected_moves, total = np.zeros((6, 3)), np.zeros((3, 3)), 0.0
    for labels in product(range(3), repeat=6):
        score = sum(emissions[t, y] + (start[y] if begins[t] else switch[labels[t - 1], y]) for t, y in enumerate(labels))
        total += np.exp(score)
        for t, y in enumerate(labels):
            expected[t, y] += np.exp(score)
            if not begins[t]:
                expected_moves[labels[t - 1], y] += np.exp(score)
    assert np.allclose(chances, expected / total) and np.allclose(moves, expected_moves / total)


def test_every_language_is_learned_and_odd_rows(spark):
    rows = [(k, f"{text} {text}", lang) for lang, text in TEXTS.items() for k in range(3)]
    rows += [(9, " ".join(["wuhu hawu uwah huwa"] * 3000), "long"), (9, None, "en"), (None, "no language", None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    model = train_languages(docs)
    assert model.languages == ["en", "fr", "long", "xx"]
    asked = [(1, TEXTS["fr"]), (2, "huwa wuhu hawu"), (3, None), (4, ""), (5, "12 + 3"), (6, TEXTS["en"]), (6, TEXTS["en"])]
    asked = spark.createDataFrame([(*r, "x") for r in asked], "doc_id long, text string, score string")
    for with_rows in (False, True):
        found = identify_languages(asked, model, with_rows).collect()
        assert sorted((r.doc_id, r.lang_pred) for r in found) == [(1, "fr"), (2, "long"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (6, "en")]
        assert all(0 <= r.score <= 1 for r in found)
    assert identify_languages(asked.limit(0), model).count() == 0
    assert train_languages(docs.limit(0)).languages == ["und"]
