"""Rating statistics by viewer, movie, day, genre, decade and cohort.

The genre and decade statistics first reduce ratings to one row per movie (or
movie and month) with map-side partial aggregation, and only then join the
catalogue, so the large table is never exploded by genre.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.genres import release_year, split_genres
from reelrank.functions.quality import LATE_AFTER_SECONDS, in_scale, valid_rated_at, valid_rating_row
from reelrank.functions.timecols import (
    epoch_to_timestamp,
    utc_day_of_epoch,
    utc_day_of_timestamp,
    utc_month_of_epoch,
)


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    """Per viewer: all rows, valid rows, mean valid rating, first and last valid time, movies rated.

    Two aggregation levels, by ``(user, movie)`` then by user, give the
    distinct movie count without expanding the input.
    """
    valid = valid_rating_row(F.col("rating"), F.col("rated_at"))
    per_pair = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("valid"),
        F.sum(F.when(valid, F.col("rating"))).alias("stars"),
        F.min(F.when(valid, F.col("rated_at"))).alias("first"),
        F.max(F.when(valid, F.col("rated_at"))).alias("last"),
    )
    return per_pair.groupBy("user_id").agg(
        F.sum("rows").alias("num_rows"),
        F.sum("valid").alias("num_valid"),
        F.when(F.sum("valid") > 0, F.sum("stars") / F.sum("valid")).alias("mean_rating"),
        epoch_to_timestamp(F.min("first")).alias("first_rated_at"),
        epoch_to_timestamp(F.max("last")).alias("last_rated_at"),
        F.count_if(F.col("valid") > 0).alias("num_movies"),
    )


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Per movie: rows for each star value 1 to 5, their total and their mean."""
    rating = F.col("rating")
    return (
        ratings.where(in_scale(rating))
        .groupBy("movie_id")
        .agg(
            *[F.count_if(rating == k).alias(f"stars_{k}") for k in range(1, 6)],
            F.count(F.lit(1)).alias("num_ratings"),
            F.avg(rating.cast("double")).alias("mean_rating"),
        )
    )


def daily_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC day of rating: valid rows, distinct viewers, distinct movies and mean rating.

    Each row counts once for its viewer and once for its movie, and both are
    combined per day before the shuffle, so ratings are read once.
    """
    ids = F.array(
        F.struct(F.lit("viewer").alias("kind"), F.col("user_id").cast("long").alias("id")),
        F.struct(F.lit("movie").alias("kind"), F.col("movie_id").cast("long").alias("id")),
    )
    marks = ratings.where(valid_rating_row(F.col("rating"), F.col("rated_at"))).select(
        utc_day_of_epoch(F.col("rated_at")).alias("day"), "rating", F.inline(ids)
    )
    per_id = marks.groupBy("day", "kind", "id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    is_movie = F.col("kind") == "movie"
    total = F.sum(F.when(is_movie, F.col("n")))
    return per_id.groupBy("day").agg(
        total.alias("num_ratings"),
        F.count_if(~is_movie).alias("num_viewers"),
        F.count_if(is_movie).alias("num_movies"),
        (F.sum(F.when(is_movie, F.col("stars"))) / total).alias("mean_rating"),
    )


def late_days(valid_lines: DataFrame, arrivals: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """``day, late_lines, max_delay_seconds``: UTC days of rating that valid lines of a drop reach late.

    A line arrives when its file first did; lines of files without a known arrival are not late.
    """
    first = arrivals.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    delay = F.unix_seconds("received_at") - F.unix_seconds("rated_at")
    delayed = valid_lines.join(first, "file_name").select(utc_day_of_timestamp(F.col("rated_at")).alias("day"), delay.alias("delay"))
    return delayed.where(F.col("delay") > late_after_seconds).groupBy("day").agg(
        F.count("*").alias("late_lines"), F.max("delay").alias("max_delay_seconds")
    )


def late_rating_report(ratings: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC day of arrival: rows with a plausible time, how many came late, and the longest delay."""
    delay = F.unix_seconds(F.col("received_at")) - F.col("rated_at")
    return (
        ratings.where(valid_rated_at(F.col("rated_at")))
        .select(utc_day_of_timestamp(F.col("received_at")).alias("arrival_day"), delay.alias("delay"))
        .groupBy("arrival_day")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count_if(F.col("delay") > late_after_seconds).alias("late_rows"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def _per_movie(ratings: DataFrame, *extra_keys) -> DataFrame:
    """Counted rows and star sums per movie (and extra keys), over in-scale ratings."""
    return (
        ratings.where(in_scale(F.col("rating")))
        .groupBy("movie_id", *extra_keys)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    )


def _movie_genre_sets(movies: DataFrame) -> DataFrame:
    """Each catalogued movie with one row per distinct element of its genre list."""
    return movies.select(
        "movie_id", F.explode(F.array_distinct(split_genres(F.col("genres")))).alias("genre")
    )


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre element: in-scale ratings of its movies, their mean and the movies rated."""
    return (
        _per_movie(ratings)
        .join(_movie_genre_sets(movies), "movie_id")
        .groupBy("genre")
        .agg(
            F.sum("n").alias("num_ratings"),
            (F.sum("stars") / F.sum("n")).alias("mean_rating"),
            F.count(F.lit(1)).alias("num_movies"),
        )
    )


def decade_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per release decade (null for movies without a year): ratings, mean and movies rated."""
    year = release_year(F.col("title"))
    decades = movies.select("movie_id", (year - year % 10).alias("decade"))
    return (
        _per_movie(ratings)
        .join(decades, "movie_id")
        .groupBy("decade")
        .agg(
            F.sum("n").alias("num_ratings"),
            (F.sum("stars") / F.sum("n")).alias("mean_rating"),
            F.count(F.lit(1)).alias("num_movies"),
        )
    )


def monthly_genre_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per UTC month and genre element: valid ratings and their mean."""
    monthly = (
        ratings.where(valid_rating_row(F.col("rating"), F.col("rated_at")))
        .withColumn("month", utc_month_of_epoch(F.col("rated_at")))
        .groupBy("movie_id", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    )
    return (
        monthly.join(_movie_genre_sets(movies), "movie_id")
        .groupBy("month", "genre")
        .agg(F.sum("n").alias("num_ratings"), (F.sum("stars") / F.sum("n")).alias("mean_rating"))
    )


def top_rated_movies(
    ratings: DataFrame, movies: DataFrame, k: int = 10, min_ratings: int = 50
) -> DataFrame:
    """The ``k`` catalogued movies with the best mean rating among those with enough ratings.

    Ties go to more ratings, then the smaller id. The global top-k is a
    bounded ordered take, not a full sort.
    """
    stats = (
        _per_movie(ratings)
        .where(F.col("n") > min_ratings)
        .select("movie_id", (F.col("stars") / F.col("n")).alias("mean_rating"), F.col("n").alias("num_ratings"))
    )
    top = (
        stats.join(movies.select("movie_id", "title"), "movie_id")
        .orderBy(F.col("mean_rating").desc(), F.col("num_ratings").desc(), "movie_id")
        .limit(k)
    )
    rank_order = Window.orderBy(F.col("mean_rating").desc(), F.col("num_ratings").desc(), "movie_id")
    return top.select(
        F.row_number().over(rank_order).alias("rank"), "movie_id", "title", "mean_rating", "num_ratings"
    )
