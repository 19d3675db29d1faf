"""Catalogue operators: popularity, genre baskets, new-title ids, shared genres and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.genres import split_genres, title_key
from reelrank.functions.quality import valid_rating_row
from reelrank.functions.timecols import epoch_to_timestamp
from reelrank.operators.ranking import ordered_sequence
from reelrank.operators.sizing import attach_single_row, in_parts

# Pairs of a movie and a new title that one task compares at most, on average.
PAIRS_PER_PART = 2_000_000


def item_popularity(ratings: DataFrame) -> DataFrame:
    """Ratings per movie id, counting every row with a non-null viewer, whatever its rating.

    Ids missing from the catalogue are kept. Partial aggregation before the
    shuffle keeps a blockbuster's rows from meeting in one task.
    """
    return ratings.groupBy("movie_id").agg(F.count("user_id").alias("num_ratings"))


def popular_movies(ratings: DataFrame, movies: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Catalogued movies with strictly more than ``min_ratings`` rating rows, as genre baskets.

    Every rating row counts, whatever its value.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("num_ratings"))
    return (
        movies.select("movie_id", split_genres(F.col("genres")).alias("genres"))
        .join(counts.where(F.col("num_ratings") > min_ratings), "movie_id")
        .select("movie_id", "genres", "num_ratings")
    )


def assign_new_title_ids(movies: DataFrame, new_titles: DataFrame) -> DataFrame:
    """Give each new title the next catalogue id, in request order after the highest existing id.

    The highest id is one global aggregate attached as a scalar. Requests
    are numbered by a distributed ordered sequence, so no single task has to
    hold the whole intake.
    """
    top = movies.agg(F.coalesce(F.max("movie_id"), F.lit(0)).alias("max_id"))
    numbered = ordered_sequence(new_titles.select("request_id", "title", "genres"), "request_id", "seq")
    return attach_single_row(numbered, top).select(
        "request_id",
        (F.col("max_id") + F.col("seq")).cast("long").alias("movie_id"),
        "title",
        split_genres(F.col("genres")).alias("genres"),
    )


def _genre_lists(table: DataFrame, key: str, name: str) -> DataFrame:
    """The distinct genres of each id in order of first appearance; rows that share an id are put together."""
    placed = table.select(key, F.posexplode(split_genres(F.col("genres"))).alias("pos", "genre"))
    first = placed.groupBy(key, "genre").agg(F.min("pos").alias("pos"))
    in_order = F.array_sort(F.collect_list(F.struct("pos", "genre")))
    return first.groupBy(key).agg(F.transform(in_order, lambda s: s["genre"]).alias(name))


def shared_genre_titles(movies: DataFrame, new_titles: DataFrame) -> DataFrame:
    """Catalogue movies sharing a genre with each new title, and the genres shared.

    Both sides carry their lists through an equi-join on single genres. A pair
    that meets on several genres is kept where the first of them matched, so
    the matches are never shuffled. Movies are dealt into parts by the number of
    pairs that they can form. ``common_genres`` keeps the order of first
    appearance in the movie's list.
    """
    pairs = movies.count() * new_titles.count()
    own = in_parts(_genre_lists(movies, "movie_id", "own"), pairs, "movie_id", rows_per_part=PAIRS_PER_PART)
    own = own.select("*", F.explode("own").alias("genre"))
    wanted = _genre_lists(new_titles, "request_id", "wanted").select("*", F.explode("wanted").alias("genre"))
    common = F.array_intersect("own", "wanted")
    matches = own.join(wanted, "genre").select("request_id", "movie_id", "genre", common.alias("common_genres"))
    return matches.where(F.col("genre") == F.get("common_genres", F.lit(0))).drop("genre")


def catalogue_duplicates(movies: DataFrame) -> DataFrame:
    """Groups of two or more movie ids with the same normalised title and the same genres text."""
    keyed = movies.select(
        title_key(F.col("title")).alias("title_key"), "genres", "movie_id"
    )
    return (
        keyed.groupBy("title_key", "genres")
        .agg(
            F.sort_array(F.collect_list("movie_id")).alias("movie_ids"),
            F.count(F.lit(1)).alias("num_movies"),
        )
        .where(F.col("num_movies") >= 2)
    )


def replaced_movie_ids(movies: DataFrame) -> DataFrame:
    """``movie_id, kept_id`` for every catalogue entry that duplicates one with a smaller id.

    Duplicates have the same normalised title and the same genres text. An id
    that is repeated under several titles goes to the smallest id of its groups.
    """
    keyed = movies.select(title_key(F.col("title")).alias("title_key"), "genres", "movie_id")
    kept = keyed.groupBy(F.col("title_key").alias("key"), F.col("genres").alias("key_genres"))
    kept = kept.agg(F.min("movie_id").alias("kept_id"))
    same = keyed["title_key"].eqNullSafe(kept["key"]) & keyed["genres"].eqNullSafe(kept["key_genres"])
    pairs = keyed.join(kept, same).where("movie_id != kept_id")
    return pairs.groupBy("movie_id").agg(F.min("kept_id").alias("kept_id"))


def ratings_of_kept_movies(ratings: DataFrame, replaced: DataFrame) -> DataFrame:
    """The latest valid rating per viewer and movie after duplicates were folded into the movies kept.

    Ties go to the later arrival, the higher rating and the smaller original
    id, which ``rated_movie_id`` holds.
    """
    valid = ratings.where(valid_rating_row(F.col("rating"), F.col("rated_at"))).join(replaced, "movie_id", "left")
    order = F.struct("rated_at", "received_at", "rating", (-F.col("movie_id")).alias("minus_id"))
    latest = valid.groupBy("user_id", F.coalesce("kept_id", "movie_id").alias("kept")).agg(F.max(order).alias("w"))
    return latest.select(
        "user_id",
        F.col("kept").alias("movie_id"),
        "w.rating",
        epoch_to_timestamp(F.col("w.rated_at")).alias("rated_at"),
        "w.received_at",
        (-F.col("w.minus_id")).alias("rated_movie_id"),
    )
