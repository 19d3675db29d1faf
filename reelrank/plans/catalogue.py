"""Catalogue jobs: ingestion, popularity, genre baskets and patterns, new-title ids, duplicates."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import catalogue as ops
from reelrank.operators import patterns
from reelrank.sources import ingest
from reelrank.sources.tables import read_table
from reelrank.sources.workspace import fresh_dir, materialise


def ingest_movie_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the catalogue (genre lists, release years) and write it as a table."""
    out = fresh_dir(spark, "catalogue")
    return ingest.ingest_movie_catalogue(spark, f"{source_dir.rstrip('/')}/movies.parquet", out)


def item_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating rows per movie id."""
    return ops.item_popularity(read_table(spark, source_dir, "ratings"))


def popular_movies(spark: SparkSession, source_dir: str, min_ratings: int = 50) -> DataFrame:
    """Catalogued movies with more than ``min_ratings`` rating rows, as genre baskets."""
    return ops.popular_movies(
        read_table(spark, source_dir, "ratings"), read_table(spark, source_dir, "movies"), min_ratings
    )


def assign_new_title_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue ids for submitted new titles."""
    return ops.assign_new_title_ids(
        read_table(spark, source_dir, "movies"), read_table(spark, source_dir, "new_titles")
    )


def shared_genre_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue movies sharing a genre with each new title."""
    return ops.shared_genre_titles(
        read_table(spark, source_dir, "movies"), read_table(spark, source_dir, "new_titles")
    )


def catalogue_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of movie ids with the same normalised title and genres."""
    return ops.catalogue_duplicates(read_table(spark, source_dir, "movies"))


def merge_duplicate_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fold duplicate catalogue entries into one movie each and move their ratings to it.

    Writes the merged catalogue, the replaced ids with the id kept for each, and
    the merged ratings, which it returns.
    """
    movies = read_table(spark, source_dir, "movies")
    replaced = materialise(ops.replaced_movie_ids(movies), "replaced-movie-ids")
    materialise(movies.join(replaced, "movie_id", "left_anti").select(*movies.columns), "merged-catalogue")
    return materialise(ops.ratings_of_kept_movies(read_table(spark, source_dir, "ratings"), replaced), "merged-ratings")


def frequent_genre_sets(
    spark: SparkSession, source_dir: str, min_ratings: int = 50, min_support: float = 0.05
) -> DataFrame:
    """Genre sets frequent among popular movies."""
    return patterns.frequent_genre_sets(
        read_table(spark, source_dir, "ratings"),
        read_table(spark, source_dir, "movies"),
        min_ratings,
        min_support,
    )


def mine_genre_rules(
    spark: SparkSession,
    source_dir: str,
    min_ratings: int = 50,
    min_support: float = 0.05,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine genre rules; write the frequent sets and the rules as tables and return the rules."""
    transactions = patterns.genre_transactions(
        read_table(spark, source_dir, "ratings"), read_table(spark, source_dir, "movies"), min_ratings
    )
    model = patterns.fit_genre_patterns(transactions, min_support, min_confidence)
    out = fresh_dir(spark, "genre-rules")
    patterns.frequent_sets(model).write.parquet(f"{out}/frequent_sets")
    patterns.association_rules(model).write.parquet(f"{out}/rules")
    return spark.read.parquet(f"{out}/rules")
