"""Rating-history operators: selections, joins to the dimensions and cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.genres import release_year, split_genres
from reelrank.functions.quality import LIKED_STARS, valid_rating_row
from reelrank.functions.timecols import epoch_to_timestamp
from reelrank.sources.workspace import materialise

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "received_at"]


def liked_ratings(ratings: DataFrame, min_rating: int = LIKED_STARS) -> DataFrame:
    """Rows whose rating is not null and at least ``min_rating``, otherwise unchanged."""
    return ratings.where(F.col("rating") >= min_rating)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows rated 1 to 5 at a plausible time."""
    return ratings.where(valid_rating_row(F.col("rating"), F.col("rated_at")))


def user_history(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Ratings of the viewers named in a request table, once per rating row.

    A left semi join: a viewer named by several requests does not repeat rows.
    """
    return ratings.join(requests.select("user_id"), "user_id", "left_semi").select(*RATING_COLUMNS)


def explode_liked_genres(
    ratings: DataFrame, movies: DataFrame, min_rating: int = LIKED_STARS
) -> DataFrame:
    """One row per liked rating of a catalogued movie and element of its genre list."""
    liked = liked_ratings(ratings, min_rating).select("user_id", "movie_id")
    genres = movies.select("movie_id", split_genres(F.col("genres")).alias("genres"))
    return liked.join(genres, "movie_id").select(
        "user_id", "movie_id", F.explode("genres").alias("genre")
    )


def preferred_genres(ratings: DataFrame, movies: DataFrame, min_rating: int = LIKED_STARS) -> DataFrame:
    """Each viewer's distinct liked genre elements, sorted by code point.

    ``(user, genre)`` pairs are made distinct with partial aggregation, so
    repeats and a heavy rater's rows collapse before they are gathered per viewer.
    """
    liked = liked_ratings(ratings, min_rating).select("user_id", "movie_id")
    genres = movies.select("movie_id", F.array_distinct(split_genres(F.col("genres"))).alias("genres"))
    pairs = (
        liked.join(genres, "movie_id")
        .select("user_id", F.explode("genres").alias("genre"))
        .distinct()
    )
    return pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("genre")).alias("preferred_genres"))


def merged_rating_fact(ratings: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating joined to its viewer and its movie; ratings missing either drop out."""
    catalogue = movies.select(
        "movie_id",
        "title",
        split_genres(F.col("genres")).alias("genres"),
        release_year(F.col("title")).alias("year"),
    )
    people = viewers.select("user_id", "gender", "age", "occupation", "zip_code")
    return ratings.select(*RATING_COLUMNS).join(people, "user_id").join(catalogue, "movie_id").select(
        *RATING_COLUMNS, "gender", "age", "occupation", "zip_code", "title", "genres", "year"
    )


def orphan_ratings(ratings: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings whose viewer or movie is missing from the reference tables, with flags saying which.

    The missing ids are found first, from the distinct ids of the ratings, and
    are few; they are broadcast (after counting them) so the rating rows are
    scanned once and never shuffled.
    """
    missing_users = (
        ratings.select("user_id").distinct().join(viewers.select("user_id"), "user_id", "left_anti")
        .withColumn("unknown_user", F.lit(True))
    )
    missing_movies = (
        ratings.select("movie_id").distinct().join(movies.select("movie_id"), "movie_id", "left_anti")
        .withColumn("unknown_movie", F.lit(True))
    )
    flagged = (
        ratings.select(*RATING_COLUMNS)
        .join(materialise(missing_users, "unknown-users"), "user_id", "left")
        .join(materialise(missing_movies, "unknown-movies"), "movie_id", "left")
        .select(
            *RATING_COLUMNS,
            F.coalesce("unknown_user", F.lit(False)).alias("unknown_user"),
            F.coalesce("unknown_movie", F.lit(False)).alias("unknown_movie"),
        )
    )
    return flagged.where(F.col("unknown_user") | F.col("unknown_movie"))


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per viewer and movie among valid rows.

    The winner has the greatest ``rated_at``, then the later ``received_at``,
    then the higher rating. It is the maximum of a struct ordered that way,
    an aggregate Spark combines map-side, so a pair repeated many times never
    gathers in one task.
    """
    ranked = F.struct("rated_at", "received_at", "rating")
    latest = valid_ratings(ratings).groupBy("user_id", "movie_id").agg(F.max(ranked).alias("w"))
    return latest.select(
        "user_id",
        "movie_id",
        F.col("w.rating").alias("rating"),
        epoch_to_timestamp(F.col("w.rated_at")).alias("rated_at"),
        F.col("w.received_at").alias("received_at"),
    )
