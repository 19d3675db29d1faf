"""Rating statistics jobs, exact and approximate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.timecols import utc_day_of_epoch
from reelrank.operators import approx, stats
from reelrank.sources.ingest import validate_rating_lines
from reelrank.sources.keyed_table import merge_rows
from reelrank.sources.tables import read_table
from reelrank.sources.workspace import fresh_dir, materialise


def _ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "ratings")


def _movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "movies")


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-viewer rating activity."""
    return stats.user_activity_summary(_ratings(spark, source_dir))


def movie_rating_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-movie star distribution."""
    return stats.movie_rating_histogram(_ratings(spark, source_dir))


def daily_rating_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily rating volume, viewers, movies and mean."""
    return stats.daily_rating_activity(_ratings(spark, source_dir))


def _latest_day(days: DataFrame) -> DataFrame:
    values = [c for c in days.columns if c not in ("day", "revision")]
    return days.groupBy("day").agg(F.max(F.struct("revision", *values)).alias("last")).select("day", "last.*")


def restate_late_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restate the daily activity of days for which a rating drop brings late lines.

    The stored daily table gets the new figures of these days; all others stay
    as they were. Returns the restated days with their old volume. Invalid lines go to a quarantine.
    """
    out = fresh_dir(spark, "daily-activity")
    checked = validate_rating_lines(read_table(spark, source_dir, "rating_lines"))
    checked.quarantine.write.parquet(f"{out}/quarantine")
    late = materialise(stats.late_days(checked.valid, read_table(spark, source_dir, "file_arrivals")), "late-days")

    ratings = _ratings(spark, source_dir).select("user_id", "movie_id", "rating", "rated_at")
    table = f"{out}/days"
    stored = merge_rows(table, stats.daily_rating_activity(ratings).withColumn("revision", F.lit(0)), ["day"], _latest_day)

    lines = checked.valid.select("user_id", "movie_id", "rating", F.unix_seconds("rated_at").alias("rated_at"))
    both = ratings.unionByName(lines).withColumn("day", utc_day_of_epoch(F.col("rated_at")))
    restated = stats.daily_rating_activity(both.join(late, "day", "left_semi").drop("day"))
    restated = materialise(restated, "restated-days")
    old = late.join(stored.select("day", F.col("num_ratings").alias("old")), "day", "left")
    old = materialise(old.withColumn("old_num_ratings", F.coalesce("old", F.lit(0))).drop("old"), "old-days")
    merge_rows(table, restated.withColumn("revision", F.lit(1)), ["day"], _latest_day)
    return old.join(restated, "day").select(
        "day", "late_lines", "max_delay_seconds", "old_num_ratings", "num_ratings", "num_viewers", "num_movies", "mean_rating"
    )


def late_rating_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late arrivals per arrival day."""
    return stats.late_rating_report(_ratings(spark, source_dir))


def genre_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating volume and mean per genre element."""
    return stats.genre_rating_stats(_ratings(spark, source_dir), _movies(spark, source_dir))


def decade_rating_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating volume and mean per release decade."""
    return stats.decade_rating_stats(_ratings(spark, source_dir), _movies(spark, source_dir))


def monthly_genre_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly volume and mean per genre element."""
    return stats.monthly_genre_trend(_ratings(spark, source_dir), _movies(spark, source_dir))


def top_rated_movies(spark: SparkSession, source_dir: str, k: int = 10, min_ratings: int = 50) -> DataFrame:
    """The best-rated movies with enough ratings."""
    return stats.top_rated_movies(_ratings(spark, source_dir), _movies(spark, source_dir), k, min_ratings)


def approx_distinct_raters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct viewers per movie."""
    return approx.approx_distinct_raters(_ratings(spark, source_dir))


def approx_top_movies(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The most-rated movies."""
    return approx.approx_top_movies(_ratings(spark, source_dir), k)


def approx_user_activity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantiles of ratings per viewer."""
    return approx.approx_user_activity_quantiles(_ratings(spark, source_dir))
