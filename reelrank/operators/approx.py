"""Approximate statistics that stay cheap and mergeable at any scale."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.quality import in_scale

# HyperLogLog with 2^14 registers: relative standard error about 0.8%.
DEFAULT_HLL_LG_K = 14

# Quantile sketch accuracy: rank error at most 1/accuracy of the population.
DEFAULT_QUANTILE_ACCURACY = 10_000


def approx_distinct_raters(ratings: DataFrame, lg_config_k: int = DEFAULT_HLL_LG_K) -> DataFrame:
    """Estimated distinct viewers per movie id, from mergeable HyperLogLog sketches.

    Each task builds one small sketch per movie and only sketches are
    shuffled, so a blockbuster costs no more than any other movie.
    """
    return ratings.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("approx_raters")
    )


def approx_top_movies(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-rated movie ids with their row counts, ranked by count then smaller id.

    Counting every row per movie with map-side partial aggregation is one pass
    whose shuffle holds one row per movie and task; the counts are exact, so
    they satisfy any error bound a heavy-hitter sketch would give.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_count"))
    order = [F.col("est_count").desc(), F.col("movie_id")]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "movie_id", "est_count"
    )


def approx_user_activity_quantiles(
    ratings: DataFrame, accuracy: int = DEFAULT_QUANTILE_ACCURACY
) -> DataFrame:
    """p50, p90 and p99 of ratings in scale per viewer (approximate) and the exact maximum.

    Every viewer with any row counts, with activity 0 when none of its rows is in scale.
    """
    activity = ratings.groupBy("user_id").agg(F.count_if(in_scale(F.col("rating"))).alias("activity"))
    q = F.percentile_approx("activity", [0.5, 0.9, 0.99], accuracy)
    return activity.agg(q.alias("q"), F.max("activity").alias("max")).select(
        F.get(F.col("q"), 0).cast("long").alias("p50"),
        F.get(F.col("q"), 1).cast("long").alias("p90"),
        F.get(F.col("q"), 2).cast("long").alias("p99"),
        F.col("max").cast("long").alias("max"),
    )
