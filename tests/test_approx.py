"""Approximate statistics stay within their stated error bounds of the exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from reelrank.operators import approx
from reelrank.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ratings(spark, request):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param), "ratings")


def test_distinct_raters_within_bounds(ratings):
    exact = ratings.groupBy("movie_id").agg(F.countDistinct("user_id").alias("exact"))
    both = approx.approx_distinct_raters(ratings).join(exact, "movie_id", "full").collect()
    assert all(r.approx_raters is not None and r.exact is not None for r in both)
    for r in both:
        assert abs(r.approx_raters - r.exact) <= max(0.08 * r.exact, 0)
        if r.exact <= 100:
            assert abs(r.approx_raters - r.exact) <= 2


def test_top_movies_bounds(ratings):
    total = ratings.count()
    exact = dict(ratings.groupBy("movie_id").count().collect())
    top = approx.approx_top_movies(ratings).orderBy("rank").collect()
    assert len(top) == min(20, len(exact))
    for r in top:
        assert exact[r.movie_id] <= r.est_count <= exact[r.movie_id] + 0.001 * total
    heavy = {m for m, c in exact.items() if c > 0.05 * total}
    assert heavy <= {r.movie_id for r in top}
    keys = [(-r.est_count, r.movie_id) for r in top]
    assert keys == sorted(keys)


def test_activity_quantiles_rank_bounds(ratings):
    activity = sorted(
        r.a
        for r in ratings.groupBy("user_id")
        .agg(F.count_if(F.col("rating").between(1, 5)).alias("a"))
        .collect()
    )
    n = len(activity)
    got = approx.approx_user_activity_quantiles(ratings).first()
    assert got.max == activity[-1]
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        lo = sum(1 for a in activity if a < value)
        hi = sum(1 for a in activity if a <= value)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
