"""Table profiles and data-quality counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.quality import LATE_AFTER_SECONDS, RATED_AT_END, RATED_AT_START
from reelrank.operators.sizing import in_parts


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, Spark type name, null count, row count and column count.

    All counts come from one aggregate over the table; the single result row
    is then turned into one row per column.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)
    ]
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return df.agg(*aggs).select(
        F.inline(entries),
        F.col("_rows").alias("row_count"),
        F.lit(len(fields)).alias("column_count"),
    )


QUALITY_CHECKS = (
    "null_rating",
    "rating_out_of_scale",
    "null_rated_at",
    "rated_at_out_of_range",
    "unknown_user",
    "unknown_movie",
    "exact_repeat",
    "repeated_pair",
    "late_arrival",
)


def rating_quality_report(ratings: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """How many rating rows fail each data-quality check; a row may fail several.

    Equal rows are merged with their number, then rows of one (viewer, movie)
    pair, then those of one viewer, and the counts are carried along. Rows are
    dealt into parts of bounded size for it. Null ids are unknown.
    """
    rating = F.col("rating")
    rated_at = F.col("rated_at")
    in_range = (rated_at >= RATED_AT_START) & (rated_at < RATED_AT_END)
    row_checks = {
        "null_rating": rating.isNull(),
        "rating_out_of_scale": ~rating.between(1, 5),
        "null_rated_at": rated_at.isNull(),
        "rated_at_out_of_range": ~in_range,
        "late_arrival": in_range & (F.unix_seconds(F.col("received_at")) - rated_at > LATE_AFTER_SECONDS),
    }

    def failing(check: Column, rows: str) -> Column:
        return F.sum(F.when(check, F.col(rows)).otherwise(0))

    total = ratings.count()
    distinct_rows = in_parts(ratings, total, "user_id", "movie_id").groupBy(*ratings.columns).agg(F.count(F.lit(1)).alias("copies"))
    pairs = distinct_rows.groupBy("user_id", "movie_id").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("exact_repeat"),
        *[failing(check, "copies").alias(name) for name, check in row_checks.items()],
    )
    known_movies = movies.select("movie_id", F.lit(True).alias("known_movie")).distinct()
    pairs = in_parts(pairs.join(known_movies, "movie_id", "left"), total, "user_id")
    per_viewer = pairs.groupBy("user_id").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") - 1).alias("repeated_pair"),
        failing(F.col("known_movie").isNull(), "rows").alias("unknown_movie"),
        *[F.sum(name).alias(name) for name in ["exact_repeat", *row_checks]],
    )
    known_viewers = viewers.select("user_id", F.lit(True).alias("known_viewer")).distinct()
    judged = per_viewer.join(known_viewers, "user_id", "left")
    judged = judged.withColumn("unknown_user", F.when(F.col("known_viewer").isNull(), F.col("rows")).otherwise(0))
    totals = judged.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in QUALITY_CHECKS])
    counts = [F.struct(F.lit(name).alias("check_name"), F.col(name).alias("failing_rows")) for name in QUALITY_CHECKS]
    return totals.select(F.inline(F.array(*counts)))
