"""Genre association patterns among popular movies, mined with parallel FP-growth."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.catalogue import popular_movies


def genre_transactions(ratings: DataFrame, movies: DataFrame, min_ratings: int = 50) -> DataFrame:
    """One basket per popular movie with a genre list: its distinct non-empty elements.

    Empty baskets are kept, because they count towards the support base.
    """
    popular = popular_movies(ratings, movies, min_ratings).where(F.col("genres").isNotNull())
    return popular.select(
        "movie_id", F.array_distinct(F.filter("genres", lambda g: g != "")).alias("items")
    )


def fit_genre_patterns(
    transactions: DataFrame, min_support: float = 0.05, min_confidence: float = 0.8
):
    """Fit FP-growth on genre baskets; sets need ``ceil(min_support * N)`` baskets."""
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        transactions
    )


def frequent_sets(model) -> DataFrame:
    """``(items, freq)`` with each set sorted by code point."""
    return model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").cast("long"))


def association_rules(model) -> DataFrame:
    """Rules with a single-genre consequent: antecedent (sorted), consequent, confidence, lift, support."""
    return model.associationRules.select(
        F.sort_array("antecedent").alias("antecedent"),
        F.col("consequent"),
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
        F.col("support").cast("double"),
    )


def frequent_genre_sets(
    ratings: DataFrame, movies: DataFrame, min_ratings: int = 50, min_support: float = 0.05
) -> DataFrame:
    """Genre sets found together in at least ``min_support`` of popular movies."""
    return frequent_sets(fit_genre_patterns(genre_transactions(ratings, movies, min_ratings), min_support))


def genre_rules(
    ratings: DataFrame,
    movies: DataFrame,
    min_ratings: int = 50,
    min_support: float = 0.05,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Association rules between genres of popular movies."""
    model = fit_genre_patterns(genre_transactions(ratings, movies, min_ratings), min_support, min_confidence)
    return association_rules(model)
