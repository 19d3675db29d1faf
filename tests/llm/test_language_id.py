"""Language prediction by held-out accuracy, and its kernel against sets of n-grams."""

import numpy as np
from pyspark.sql import functions as F

from reelrank.llm import language_id


def test_predicts_languages_of_unseen_texts(stored):
    table = stored("documents", "sf0.01").where("lang is not null")
    model = language_id.fit_languages(table.where("doc_id % 3 != 1"), per_language=60, landmarks=40)
    assert model.languages == ["de", "en", "es", "fr"]
    unseen = table.where("doc_id % 3 = 1")
    found = language_id.predict_languages(unseen, model).join(unseen.select("doc_id", "lang"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.98


def test_kernel_is_the_share_of_common_ngrams():
    def grams(text):
        padded = f" {text.lower()} "
        return {padded[k : k + n] for n in (1, 2, 3) for k in range(len(padded) - n + 1)}

    texts = ["Der Hund", "den Hund", "chien", ""]
    rows = language_id.ngram_rows(texts)
    sets = [grams(text) for text in texts]
    want = [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in sets] for a in sets]
    assert np.allclose(rows @ rows.T, want, atol=1e-6)


def test_odd_texts(documents):
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, "ein Wort"), (4, "ein Wort"), (None, "ein Wort"), (5, "der die das " * 40_000)]
    model = language_id.fit_languages(documents([(i, f"word number {i}") for i in range(20)]))
    got = language_id.predict_languages(documents(rows), model).collect()
    assert sorted((row.doc_id or 0, row.lang_pred) for row in got) == [(0, "en"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "en")]
    assert all(0 <= row.score <= 1 for row in got)
    assert language_id.predict_languages(documents([]), model).collect() == []


def test_nothing_to_learn_from(documents):
    model = language_id.fit_languages(documents([(1, None), (2, "...")]))
    assert model.languages == []
    assert [tuple(row) for row in language_id.predict_languages(documents([(7, "text")]), model).collect()] == [(7, "und", 0.0)]
