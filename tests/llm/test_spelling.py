"""Spelling variants against a comparison of all words."""

import random

import pytest

from reelrank.llm.spelling import letter_runs, near_words, spelling_forms


def one_edit(a, b):
    """Whether one code point inserted, deleted or replaced makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[start + (len(a) == len(b)) :] == b[start + 1 :]


def test_near_words_are_those_one_edit_apart(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 7))) for _ in range(400)}
    words |= {"a" * 60, "a" * 61, "b" + "a" * 59, "ab" * 40}
    got = [tuple(row) for row in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_forms_lead_to_the_most_frequent_spelling(spark):
    # Made-up misspellings: each is five times rarer than the next; ``colours`` and ``colouru`` tie.
    counts = {"colour": 125, "colou": 25, "colo": 5, "colours": 20, "colouru": 20, "colourss": 4, "zebra": 1, "lonely": 9}
    rows = [(word, 1) for word, n in counts.items() for _ in range(n)] + [(None, 1)] * 3
    found = spelling_forms(spark.createDataFrame(rows, "word string, n int"), min_chars=4, min_count=2)
    got = {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in found.collect()}
    assert got == {
        "colour": (None, "colour", 125, 3, None),
        "colou": ("colour", "colour", 25, 2, 125),
        "colo": ("colou", "colour", 5, 1, 25),
        "colours": ("colour", "colour", 20, 3, 125),
        "colouru": ("colour", "colour", 20, 2, 125),
        "colourss": ("colours", "colour", 4, 1, 20),
        "lonely": (None, "lonely", 9, 0, None),
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "12 !?")]])
def test_texts_without_words_have_no_forms(documents, rows):
    assert spelling_forms(letter_runs(documents(rows))).collect() == []


def test_letter_runs_keep_accented_capitals(documents):
    rows = [(1, "Abc-DÉf1x"), (1, "Abc-DÉf1x"), (2, "a" * 50_000)]
    assert sorted(row.word for row in letter_runs(documents(rows)).collect()) == sorted(["abc", "dÉf", "x"] * 2 + ["a" * 50_000])
