"""Hard negatives against a search that scores all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def all_scored(rows, k=5):
    """The same result from plain loops over (id, vector, label) without odd rows."""
    whole = {i: (np.floor(256 * np.array(v, np.float32).astype(float)), label) for i, v, label in rows}
    found = []
    for anchor in (i for i in whole if i % 10 == 0):
        vector, label = whole[anchor]
        scores = sorted((-int(vector @ other), i, own) for i, (other, own) in whole.items() if i != anchor)
        for positive, positive_id, _ in [s for s in scores if s[2] == label][:k]:
            near = [s for s in scores if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:k]
            found += [(anchor, positive_id, n + 1, i, -positive, -score) for n, (score, i, _) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("group", [16_384, 60])
def test_negatives_are_those_of_a_full_search(spark, monkeypatch, group):
    monkeypatch.setattr(hard_negatives, "ROW_GROUP", group)
    monkeypatch.setattr(hard_negatives, "ANCHOR_GROUP", max(10, group // 6))
    random = np.random.default_rng(5)
    centres = random.normal(size=(4, 20))
    rows = [(i, (centres[i % 4] + random.normal(size=20)).round(2).tolist(), int(random.integers(3))) for i in range(200)]
    rows += [(200 + i, rows[7][1], i % 3) for i in range(40)]  # one vector many times: ties
    odd = [(300, None, 1), (310, [1.0, None] * 10, 1), (320, [math.nan] * 20, 1), (330, [math.inf] * 20, 1), (340, rows[0][1], None), (None, rows[0][1], 1)]
    table = spark.createDataFrame([(*row, 0) for row in rows + rows[:50] + odd], SCHEMA)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(row) for row in got.collect()) == all_scored(rows)


def test_bounds_hold_for_every_segment_length():
    random = np.random.default_rng(6)
    left, right = random.normal(size=(30, 21)), random.normal(size=(40, 21))
    for length in (1, 2, 5, 16, 32):
        (mean, deviation), (row_mean, row_deviation) = (hard_negatives.summaries(x, length) for x in (left, right))
        assert (abs(left @ right.T - mean @ row_mean.T) <= deviation @ row_deviation.T + 1e-9).all()


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 0.0], 1, 0)], [(0, [], 1, 0), (1, [], 1, 0), (2, [1.0], 2, 0)]])
def test_small_tables(spark, rows):
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    # An empty vector scores 0 with everything, and 0 lies between 80% and 100% of 0.
    assert [tuple(row) for row in got] == ([(0, 1, 1, 2, 0, 0)] if len(rows) == 3 else [])
