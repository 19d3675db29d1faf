"""Invariants of the jobs built on learned models, whose exact output depends on the fit."""

import os

import pytest

from reelrank.plans import catalogue, segments


@pytest.fixture(scope="module")
def source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_recommend_cold_start_lists_are_shared_per_segment(spark, source):
    rows = segments.recommend_cold_start(spark, source).collect()
    lists = {}
    for r in rows:
        lists.setdefault(r.cohort, {}).setdefault(r.request_id, []).append((r.rank, r.movie_id))
    for per_request in lists.values():
        distinct = {tuple(sorted(v)) for v in per_request.values()}
        assert len(distinct) == 1
        assert all(len(v) <= 5 for v in per_request.values())


def test_mined_rules_follow_from_frequent_sets(spark, source):
    rules = catalogue.mine_genre_rules(spark, source, min_ratings=25).collect()
    assert all(r.confidence >= 0.8 and len(r.consequent) == 1 for r in rules)
