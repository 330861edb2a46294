from itertools import product

import numpy as np

from wordmill.llm.word_languages import document_languages, expected_changes, fit, forward_backward, identify_languages, label_words, marginals


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    scores, changes = rng.normal(size=(150, 3)), rng.normal(size=(3, 3))
    opening = np.zeros(150, bool)
    opening[[0, 1, 70, 128]] = True
    got = marginals(scores, opening, changes)
    for a, b in ((0, 1), (1, 70), (70, 128), (128, 150)):
        before, after = [np.exp(scores[a])], [np.ones(3)]
        for t in range(a + 1, b):
            before.append(before[-1] / before[-1].sum() @ np.exp(changes) * np.exp(scores[t]))
        for t in range(b - 1, a, -1):
            v = np.exp(changes) @ (after[-1] * np.exp(scores[t]))
            after.append(v / v.sum())
        p = np.array(before) * np.array(after[::-1])
        assert np.allclose(got[a:b], p / p.sum(1, keepdims=True))


def test_changes_equal_the_sum_over_all_sequences():
    rng = np.random.default_rng(1)
    scores, changes = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    words, pairs = np.zeros((5, 3)), np.zeros((4, 3, 3))
    for labels in product(range(3), repeat=5):
        weight = np.exp(sum(scores[t, x] for t, x in enumerate(labels)) + sum(changes[x, y] for x, y in zip(labels, labels[1:])))
        for t, x in enumerate(labels):
            words[t, x] += weight
        for t, (x, y) in enumerate(zip(labels, labels[1:])):
            pairs[t, x, y] += weight
    opening = np.arange(5) == 0
    assert np.allclose(marginals(scores, opening, changes), words / words.sum(1, keepdims=True))
    assert np.allclose(expected_changes(*forward_backward(scores, opening, changes), changes), pairs / pairs.sum((1, 2), keepdims=True))


def test_rare_languages_and_other_scripts_are_learned(spark):
    texts = {"en": "the house of the old man and his dog was near the river", "el": "το σπίτι του γέρου και ο σκύλος του ήταν κοντά στο ποτάμι", "ru": "дом старика и его собаки был рядом с рекой"}
    rows = [(i, texts["en"], "en") for i in range(400)] + [(1000 + i, texts[x], x) for i in range(3) for x in ("el", "ru")]
    field = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 20)
    assert field.languages == ["el", "en", "ru"]
    docs = spark.createDataFrame([(1, "ο σκύλος του σπίτι"), (2, "the dog and the man"), (3, "собаки и дом")], "doc_id long, text string")
    assert [r.lang_pred for r in identify_languages(docs, field).collect()] == ["el", "en", "ru"]


def test_held_out_accuracy_and_code_switching(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = document_languages(spark, sf01).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 100 and sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)
    field = fit(docs, 300)
    halves = [docs.where((docs.lang == x) & (docs.n_chars > 800)).orderBy("doc_id").first().text[:600].encode() for x in ("en", "de")]
    data = np.frombuffer(b" ".join(halves), np.uint8)
    p, _ = label_words(data, np.array([0, len(data)]), field)
    named = np.array(field.languages)[p.argmax(1)]
    assert (named[:60] == "en").mean() > 0.9 and (named[-50:] == "de").mean() > 0.9


def test_odd_rows(spark, sf001):
    field = fit(spark.read.parquet(f"{sf001}/documents.parquet"), 100)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 %% 3"), (3, "é"), (None, "the of and " * 50_000), (5, "\n")], "doc_id long, text string").selectExpr("*", "1 AS letters")
    got = identify_languages(docs, field).collect()
    assert [r.lang_pred == "und" for r in got] == [True, True, True, False, False, True] and got[4].lang_pred == "en"
    nothing = fit(docs.selectExpr("*", "string(null) AS lang"))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.limit(0), field).count() == 0
