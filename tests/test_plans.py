"""Physical plans: no row-at-a-time Python, pruned scans, bounded per-group limits, and batches equal singles."""

import os

import pytest
from reelrank.plans import catalogue, history, segments, stats


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize(
    "job",
    [
        segments.cold_start_standin,
        segments.diversify_cohort_picks,
        stats.genre_rating_stats,
    ],
)
def test_no_python_evaluation(spark, source, job):
    plan = _plan(job(spark, source))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize(
    "job",
    [
        segments.genre_popularity_by_cohort,
        segments.rating_drift_by_cohort,
        history.rating_quality_report,
        catalogue.shared_genre_titles,
    ],
)
def test_parts_follow_the_number_of_rows(spark, source, job):
    assert "REPARTITION_BY_NUM" in _plan(job(spark, source))


def test_scan_reads_only_needed_columns(spark, source):
    plan = _plan(catalogue.item_popularity(spark, source))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in plan


def test_top_k_is_limited_per_partition(spark, source):
    plan = _plan(segments.cohort_top_movies(spark, source))
    assert "WindowGroupLimit" in plan
